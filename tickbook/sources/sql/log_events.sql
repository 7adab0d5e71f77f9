-- The valid lines of all logs: their fields as text, and those that are whole numbers as digits.
SELECT *, whole['tick']::BIGINT AS tick
FROM (
    SELECT file_name, seq, fields['event_name'] AS event_name, fields,
           map_from_entries([(e.key, split_part(e.value, '.', 1)) FOR e IN map_entries(fields)
                             IF regexp_full_match(e.value, '-?\d+(\.0)?')]) AS whole
    FROM (
        SELECT file_name, seq, try_cast(try_cast(line AS JSON) AS MAP(VARCHAR, VARCHAR)) AS fields
        FROM (SELECT DISTINCT file_name, seq, line FROM event_log)
    )
    WHERE event_name <> ''
)

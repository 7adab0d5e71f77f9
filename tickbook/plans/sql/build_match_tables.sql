-- The rows that accepted logs give each match table.
-- uses: accepted_events, match_table_events
SELECT match_id, table_name, count(DISTINCT CASE table_name
    WHEN 'parse_header' THEN 0
    WHEN 'parse_players' THEN if(whole['steamid'] IS NULL, NULL, whole['user_id']::BIGINT)
    ELSE if(tick IS NULL, NULL, seq) END) AS row_count
FROM accepted_events JOIN match_table_events USING (event_name)
GROUP BY match_id, table_name
HAVING row_count > 0

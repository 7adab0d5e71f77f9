-- Exported deaths with typed cells. An absent number is 0 and an absent flag false.
-- uses: csv_rows
SELECT folder, fields['match_id'] AS match_id, numbers[1] AS tick, numbers[2] AS attacker_steamid,
       numbers[3] AS player_steamid, numbers[4] AS assister,
       CASE WHEN lower(fields['headshot']) = 'true' THEN true
            WHEN lower(fields['headshot']) = 'false' OR NOT map_contains(fields, 'headshot') THEN false END AS headshot,
       fields['weapon'] AS weapon
FROM (
    SELECT *, [
        if(map_contains(fields, name), try_cast(regexp_extract(fields[name], '^(-?\d+)(\.0)?$', 1) AS BIGINT), 0)
        FOR name IN ['tick', 'attacker_steamid', 'player_steamid', 'assister']
    ] AS numbers
    FROM csv_rows
    WHERE table_name = 'player_death' AND fields IS NOT NULL
)

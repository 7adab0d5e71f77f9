-- Logged roster records with typed fields and the log's map.
-- uses: header_table
SELECT file_name, seq,
       try_cast(whole['steamid'] AS BIGINT) AS steamid, try_cast(whole['user_id'] AS BIGINT) AS user_id,
       fields['name'] AS name, fields['starting_side'] AS starting_side,
       try_cast(whole['entity_id'] AS BIGINT) AS entity_id, try_cast(whole['rank_id'] AS INT) AS rank_id,
       fields['rank_name'] AS rank_name, try_cast(whole['comp_wins'] AS INT) AS comp_wins,
       fields['crosshair_code'] AS crosshair_code, map_name AS match_map
FROM log_events LEFT JOIN header_table USING (file_name)
WHERE event_name = 'parse_players'

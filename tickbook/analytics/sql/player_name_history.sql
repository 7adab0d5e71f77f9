-- Spells of one name per player.
-- uses: checked_headers
WITH numbered AS (
    SELECT steamid, name, match_id, match_date,
           row_number() OVER (PARTITION BY steamid ORDER BY match_date, match_id, user_id) AS overall,
           row_number() OVER (PARTITION BY steamid, name ORDER BY match_date, match_id, user_id) AS of_name
    FROM parse_players JOIN checked_headers USING (match_id)
    WHERE steamid <> 0 AND name IS NOT NULL AND match_date IS NOT NULL
), spells AS (
    SELECT steamid, name, min(overall) AS began, min(match_date) AS valid_from, count(DISTINCT match_id) AS matches
    FROM numbered
    GROUP BY steamid, name, overall - of_name
)
SELECT steamid, (row_number() OVER in_order)::INT AS version, name, valid_from,
       lead(valid_from) OVER in_order AS valid_to, matches
FROM spells
WINDOW in_order AS (PARTITION BY steamid ORDER BY began)

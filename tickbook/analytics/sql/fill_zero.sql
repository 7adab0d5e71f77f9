-- The scoreboard without missing counts.
-- uses: scoreboard
SELECT match_id, steamid, name, user_id, coalesce(COLUMNS(* EXCLUDE (match_id, steamid, name, user_id)), 0)
FROM scoreboard

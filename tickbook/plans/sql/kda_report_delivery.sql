-- The scoreboard rows of matches with a header.
-- uses: scoreboard, checked_headers
SELECT match_id, match_date, steamid, name, user_id, kills, death, assist
FROM scoreboard JOIN checked_headers USING (match_id)

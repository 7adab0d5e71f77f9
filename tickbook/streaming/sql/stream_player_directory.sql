-- The directory once all rosters have arrived.
-- uses: checked_headers
SELECT steamid,
       last(name ORDER BY match_date NULLS FIRST, match_id, user_id) AS name,
       last(rank_id ORDER BY match_date NULLS FIRST, match_id, user_id) AS rank_id,
       count(DISTINCT match_id) AS matches, min(match_date) AS first_date, max(match_date) AS last_date
FROM parse_players LEFT JOIN checked_headers USING (match_id)
WHERE steamid <> 0
GROUP BY steamid

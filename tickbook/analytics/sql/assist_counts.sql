-- Assists per match and user_id.
-- uses: live_deaths
SELECT match_id, assister, count(*) AS assist FROM live_deaths WHERE assister <> 0 GROUP BY ALL

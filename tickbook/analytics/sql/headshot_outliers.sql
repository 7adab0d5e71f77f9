-- Headshots against those expected from each player's weapons.
-- uses: live_deaths
WITH rated AS (
    SELECT attacker_steamid AS steamid, headshot, avg(headshot::INT) OVER (PARTITION BY weapon) AS p
    FROM live_deaths
    WHERE attacker_steamid <> 0 AND weapon IS NOT NULL AND headshot IS NOT NULL
)
SELECT steamid, count(*) AS kills, count(*) FILTER (headshot) AS headshots, sum(p) AS expected,
       (headshots - expected) / nullif(sqrt(sum(p * (1 - p))), 0) AS z_score,
       coalesce(z_score > 4, false) AS flagged
FROM rated
GROUP BY steamid
HAVING count(*) >= 30

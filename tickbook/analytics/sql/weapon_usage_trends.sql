-- Kills per weapon by map and month, with subtotals.
-- uses: live_deaths, checked_headers
WITH levelled AS (
    SELECT d.*, coalesce(map_name, 'unknown') AS own_map, coalesce(month, 'unknown') AS own_month,
           unnest(['map_month', 'map', 'month', 'total']) AS level
    FROM live_deaths d LEFT JOIN checked_headers USING (match_id)
    WHERE weapon IS NOT NULL
), counted AS (
    SELECT level, if(level LIKE 'map%', own_map, 'all') AS map_name,
           if(level LIKE '%month', own_month, 'all') AS month, weapon,
           count(*) AS kills, count(*) FILTER (headshot) AS headshots,
           count(DISTINCT nullif(attacker_steamid, 0)) AS users
    FROM levelled
    GROUP BY ALL
)
SELECT *, kills / sum(kills) OVER (PARTITION BY level, map_name, month) AS kill_share FROM counted

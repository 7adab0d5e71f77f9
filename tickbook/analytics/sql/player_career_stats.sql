-- Totals and ratios per player.
-- uses: player_lines
SELECT *, kills / nullif(deaths, 0) AS kill_death_ratio, headshot_kills / nullif(gross_kills, 0) AS headshot_rate
FROM (
    SELECT steamid, count(*) AS matches, sum(COLUMNS(* EXCLUDE (match_id, steamid)))::BIGINT
    FROM player_lines
    GROUP BY steamid
)

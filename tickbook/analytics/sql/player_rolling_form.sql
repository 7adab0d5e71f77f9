-- Kills over deaths in each player's last five dated matches.
-- uses: player_lines, checked_headers
SELECT steamid, match_id, match_date, gross_kills, deaths, (count(*) OVER recent)::INT AS recent_matches,
       sum(gross_kills) OVER recent / nullif(sum(deaths) OVER recent, 0) AS recent_ratio,
       (match_date - lag(match_date) OVER recent)::INT AS days_since_last
FROM player_lines JOIN checked_headers USING (match_id)
WHERE match_date IS NOT NULL
WINDOW recent AS (PARTITION BY steamid ORDER BY match_date, match_id ROWS 4 PRECEDING)

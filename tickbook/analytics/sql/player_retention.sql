-- Active players per cohort and months since its first.
-- uses: checked_headers
WITH seen AS (
    SELECT steamid, match_date, min(match_date) OVER (PARTITION BY steamid) AS first_date
    FROM parse_players JOIN checked_headers USING (match_id)
    WHERE steamid <> 0 AND match_date IS NOT NULL
), counted AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort, date_diff('month', first_date, match_date)::INT AS months_later,
           count(DISTINCT steamid) AS players
    FROM seen
    GROUP BY ALL
)
SELECT *, max(players) OVER (PARTITION BY cohort) AS cohort_size, players / cohort_size AS retention FROM counted

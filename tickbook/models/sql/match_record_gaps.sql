-- How far team t led on earlier wins minus losses, in each dated match with two teams and a winner.
-- uses: player_match_results, checked_headers
WITH seats AS (
    SELECT r.*, match_date FROM player_match_results r JOIN checked_headers USING (match_id)
    WHERE match_date IS NOT NULL
), records AS (
    SELECT *, (SELECT count(*) FILTER (e.result = 'win') - count(*) FILTER (e.result = 'loss') FROM seats e
               WHERE e.steamid = s.steamid AND e.match_date < s.match_date) AS record
    FROM seats s
)
SELECT match_id, match_date, bool_or(team = 't' AND result = 'win') AS t_won,
       sum(if(team = 't', record, -record))::BIGINT AS record_gap, match_date >= DATE '2024-10-01' AS is_test
FROM records
WHERE result <> 'draw'
GROUP BY match_id, match_date
HAVING count(DISTINCT team) = 2

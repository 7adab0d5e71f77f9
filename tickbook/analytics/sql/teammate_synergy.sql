-- Win rates of pairs with three or more matches together.
-- uses: player_match_results
WITH rated AS (SELECT *, avg((result = 'win')::INT) OVER (PARTITION BY steamid) AS rate FROM player_match_results)
SELECT a.steamid AS steamid_a, b.steamid AS steamid_b, count(*) AS matches, count(*) FILTER (a.result = 'win') AS wins,
       wins / matches AS win_rate, any_value((a.rate + b.rate) / 2) AS usual_rate
FROM rated a JOIN rated b USING (match_id, team)
WHERE a.steamid < b.steamid
GROUP BY 1, 2
HAVING count(*) >= 3

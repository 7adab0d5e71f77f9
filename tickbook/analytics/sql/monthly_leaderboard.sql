-- The top ten per server and month.
-- uses: player_lines, checked_headers
SELECT server_name, month,
       row_number() OVER (PARTITION BY server_name, month ORDER BY kills DESC, deaths, steamid)::INT AS place,
       steamid, matches, kills, deaths
FROM (
    SELECT server_name, month, steamid, count(*) AS matches, sum(kills)::BIGINT AS kills, sum(deaths)::BIGINT AS deaths
    FROM player_lines JOIN checked_headers USING (match_id)
    WHERE server_name IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10

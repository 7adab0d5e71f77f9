-- What follows the first round of a half, per map and side.
-- uses: round_halves
SELECT coalesce(h.map_name, 'unknown') AS map_name, if(a.winner = 2, 't', 'ct') AS side, count(*) AS pistol_wins,
       count(*) FILTER (b.winner = a.winner) AS won_next,
       count(*) FILTER (b.winner = a.winner AND c.winner = a.winner) AS won_next_two,
       won_next_two / pistol_wins AS conversion_rate
FROM round_halves a
JOIN round_halves b ON b.match_id = a.match_id AND b.round_no = a.round_no + 1
JOIN round_halves c ON c.match_id = a.match_id AND c.round_no = a.round_no + 2
LEFT JOIN parse_header h ON h.match_id = a.match_id
WHERE a.round_no IN (1, 16) AND a.winner IN (2, 3)
GROUP BY 1, 2

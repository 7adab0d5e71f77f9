-- What every report of a match says besides its data.
-- uses: checked_headers, half_scores
WITH halves AS (
    SELECT match_id, half,
           to_json(list(struct_pack(winner_starting_side, rounds) ORDER BY winner))::VARCHAR AS score
    FROM half_scores
    GROUP BY ALL
)
SELECT h.match_id, coalesce(a.score, '[]') AS score_first_half, coalesce(b.score, '[]') AS score_second_half,
       map_name AS match_map, match_date::VARCHAR AS match_date
FROM checked_headers h
LEFT JOIN halves a ON a.match_id = h.match_id AND a.half = 1
LEFT JOIN halves b ON b.match_id = h.match_id AND b.half = 2

-- One summary line per header.
-- uses: checked_headers, match_start_tick, final_scores
SELECT match_id, map_name AS match_map, match_date, start_tick,
       coalesce(s.rounds, 0) AS rounds, coalesce(s.t_score, 0) AS t_score, coalesce(s.ct_score, 0) AS ct_score,
       CASE WHEN s.t_score > s.ct_score THEN 't'
            WHEN s.t_score < s.ct_score THEN 'ct'
            WHEN s.t_score > 0 THEN 'draw' END AS result,
       coalesce(s.t_score + s.ct_score > 30, false) AS overtime
FROM checked_headers
LEFT JOIN match_start_tick USING (match_id)
LEFT JOIN final_scores s USING (match_id)

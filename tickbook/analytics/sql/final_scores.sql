-- The score after each match's last round.
-- uses: round_halves
SELECT match_id, max(round_no) AS rounds, max(t_score) AS t_score, max(ct_score) AS ct_score
FROM round_halves
GROUP BY ALL

-- Numbered rounds with the running score.
WITH numbered AS (
    SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY tick, winner NULLS LAST) AS round_no,
           tick, winner
    FROM round_end
), labelled AS (
    SELECT *, if(round_no <= 15, 1, 2) AS half,
           CASE winner WHEN 2 THEN if(half = 1, 't', 'ct') WHEN 3 THEN if(half = 1, 'ct', 't') END
               AS winner_starting_side
    FROM numbered
)
SELECT *,
       count(*) FILTER (winner_starting_side = 't') OVER so_far AS t_score,
       count(*) FILTER (winner_starting_side = 'ct') OVER so_far AS ct_score
FROM labelled
WINDOW so_far AS (PARTITION BY match_id ORDER BY round_no)

-- Per ranker run: the twelve smallest example ids with readable verdicts.
WITH p AS (
  SELECT run_id, example_id, any_value(label) AS label, any_value(probs) AS probs
  FROM predictions GROUP BY run_id, example_id
),
r AS (
  SELECT run_id, example_id, label, probs[1] AS score,
         row_number() OVER (PARTITION BY run_id ORDER BY example_id) AS rn
  FROM p WHERE len(probs) = 1
)
SELECT run_id, example_id, score, label,
       CASE WHEN score IS NULL OR isnan(score) THEN NULL ELSE printf('%.2f', score * 100) || '%' END AS predicted,
       CASE WHEN label = 1 THEN 'Good Rating' WHEN label = 0 THEN 'Bad Rating' END AS verdict
FROM r WHERE rn <= 12

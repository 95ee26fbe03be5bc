-- Per ranker run: counted rows, mean clipped log loss, accuracy at p > 0.5.
WITH p AS (
  SELECT run_id, example_id, any_value(label) AS label, any_value(probs) AS probs
  FROM predictions GROUP BY run_id, example_id
),
b AS (
  SELECT run_id, label, probs[1] AS p FROM p
  WHERE len(probs) = 1 AND label IN (0, 1) AND probs[1] IS NOT NULL AND NOT isnan(probs[1])
)
SELECT run_id, count(*) AS n_rows,
       avg(-(label * ln(least(greatest(p, 1e-7), 1 - 1e-7))
             + (1 - label) * ln(1 - least(greatest(p, 1e-7), 1 - 1e-7)))) AS log_loss,
       avg(CASE WHEN (p > 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM b GROUP BY run_id

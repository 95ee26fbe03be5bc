-- Per digit run: accuracy, cross-entropy and squared error of saved predictions.
WITH p AS (
  SELECT run_id, example_id, any_value(label) AS label, any_value(probs) AS probs
  FROM predictions GROUP BY run_id, example_id
),
d AS (
  SELECT * FROM p
  WHERE len(probs) = 10 AND label BETWEEN 0 AND 9
    AND len(list_filter(probs, lambda x: x IS NULL OR isnan(x))) = 0
)
SELECT run_id, count(*) AS n_rows,
       avg(CASE WHEN list_position(probs, list_max(probs)) - 1 = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(-ln(greatest(probs[label + 1], 1e-7))) AS cross_entropy,
       avg(list_sum(list_transform(range(10), lambda k: (probs[k + 1] - CASE WHEN k = label THEN 1.0 ELSE 0.0 END) ** 2))) / 10 AS mse
FROM d GROUP BY run_id

-- Exploding (NaN or infinite) and vanishing (mean |x| under 10) gradient tensors.
WITH g AS (
  SELECT run_id, step, name, any_value("values") AS v FROM tensor_values
  WHERE collection = 'gradients' AND "values" IS NOT NULL GROUP BY run_id, step, name
),
f AS (
  SELECT *, list_filter(v, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)) AS fin FROM g
)
SELECT run_id, step, name,
       len(list_filter(v, lambda x: x IS NOT NULL AND (isnan(x) OR isinf(x)))) > 0 AS exploding,
       CASE WHEN len(fin) > 0 THEN list_sum(list_transform(fin, lambda x: abs(x))) / len(fin) END AS mean_abs,
       coalesce(CASE WHEN len(fin) > 0 THEN list_sum(list_transform(fin, lambda x: abs(x))) / len(fin) END < 10, false) AS vanishing
FROM f

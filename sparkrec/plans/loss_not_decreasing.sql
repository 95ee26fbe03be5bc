-- Each saved loss against the previous save of the same run.
WITH l AS (
  SELECT run_id, step, any_value("values")[1] AS loss FROM tensor_values
  WHERE collection = 'losses' AND "values" IS NOT NULL GROUP BY run_id, step
),
c AS (
  SELECT run_id, step, loss, lag(loss) OVER (PARTITION BY run_id ORDER BY step) AS prev_loss FROM l
)
SELECT run_id, step, loss, prev_loss,
       (prev_loss - loss) / nullif(prev_loss, 0) * 100 AS drop_pct,
       coalesce((prev_loss - loss) / nullif(prev_loss, 0) * 100 < 99 AND NOT isnan((prev_loss - loss) / nullif(prev_loss, 0)), false) AS not_decreasing,
       coalesce((loss - prev_loss) / nullif(prev_loss, 0) * 100 > 5 AND NOT isnan((loss - prev_loss) / nullif(prev_loss, 0)), false) AS increased
FROM c WHERE prev_loss IS NOT NULL

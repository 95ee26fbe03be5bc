-- The best trial of each tuning job.
WITH t AS (SELECT DISTINCT ON (trial_id) * FROM trials),
r AS (
  SELECT *, row_number() OVER (PARTITION BY tuning_job ORDER BY objective DESC, trial_id) AS rank
  FROM t WHERE objective IS NOT NULL AND NOT isnan(objective)
)
SELECT tuning_job, trial_id, trial_name, objective, learning_rate, epochs, batch_size FROM r WHERE rank = 1

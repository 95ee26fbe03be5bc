-- The shared account's samples in time order with positions from 1.
SELECT row_number() OVER (ORDER BY ts, item_id, rating NULLS FIRST) AS position, *
FROM {{training_samples}} WHERE user_id = 7

-- The first ten samples by user, time, item and rating.
SELECT row_number() OVER (ORDER BY user_id, ts, item_id, rating NULLS FIRST) AS position, *
FROM (SELECT * FROM {{training_samples}} ORDER BY user_id, ts, item_id, rating NULLS FIRST LIMIT 10)

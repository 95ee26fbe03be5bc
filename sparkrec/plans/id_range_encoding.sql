-- Candidate and history ids checked against the catalogue id domain 1..n (0 = padding).
WITH s AS (SELECT * FROM {{training_samples}}), n AS (SELECT max(item_id) AS n FROM movies),
e AS (
  SELECT user_id, ts, item_id, rating,
         CASE WHEN item_id BETWEEN 1 AND n THEN item_id ELSE -1 END AS item_index,
         CASE WHEN recent_item_1 IS NULL THEN 0 WHEN recent_item_1 BETWEEN 1 AND n THEN recent_item_1 ELSE -1 END AS history_index_1,
         CASE WHEN recent_item_2 IS NULL THEN 0 WHEN recent_item_2 BETWEEN 1 AND n THEN recent_item_2 ELSE -1 END AS history_index_2,
         CASE WHEN recent_item_3 IS NULL THEN 0 WHEN recent_item_3 BETWEEN 1 AND n THEN recent_item_3 ELSE -1 END AS history_index_3,
         CASE WHEN recent_item_4 IS NULL THEN 0 WHEN recent_item_4 BETWEEN 1 AND n THEN recent_item_4 ELSE -1 END AS history_index_4,
         CASE WHEN recent_item_5 IS NULL THEN 0 WHEN recent_item_5 BETWEEN 1 AND n THEN recent_item_5 ELSE -1 END AS history_index_5
  FROM s, n
)
SELECT *, (item_index <> -1 AND history_index_1 <> -1 AND history_index_2 <> -1 AND history_index_3 <> -1
           AND history_index_4 <> -1 AND history_index_5 <> -1) AS in_range
FROM e

-- History vectors weighted by sigmoid(e . c) and summed; missing slots skipped.
WITH v AS (SELECT * FROM {{item_vectors_load}}),
j AS (
  SELECT s.user_id, s.ts, s.item_id, s.rating, coalesce(c.vector, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) AS c,
         list_filter([h1.vector, h2.vector, h3.vector, h4.vector, h5.vector], lambda e: e IS NOT NULL) AS hs
  FROM {{training_samples}} s
  LEFT JOIN v c ON c.item_id = s.item_id
  LEFT JOIN v h1 ON h1.item_id = s.recent_item_1
  LEFT JOIN v h2 ON h2.item_id = s.recent_item_2
  LEFT JOIN v h3 ON h3.item_id = s.recent_item_3
  LEFT JOIN v h4 ON h4.item_id = s.recent_item_4
  LEFT JOIN v h5 ON h5.item_id = s.recent_item_5
),
w AS (
  SELECT *, list_transform(hs, lambda e: 1 / (1 + exp(-list_sum(list_transform(range(10), lambda i: e[i + 1] * c[i + 1]))))) AS ws
  FROM j
)
SELECT user_id, ts, item_id, rating,
       list_transform(range(10), lambda d: coalesce(list_sum(list_transform(range(len(hs)), lambda k: ws[k + 1] * hs[k + 1][d + 1])), 0.0)) AS pooled
FROM w

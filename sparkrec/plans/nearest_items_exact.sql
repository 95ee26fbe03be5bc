-- The five items closest to the default query vector by Euclidean distance.
WITH v AS (SELECT * FROM {{item_vectors_load}}),
d AS (
  SELECT item_id,
         sqrt(list_sum(list_transform(range(10), lambda i: (vector[i + 1] - [0.795, 0.583, 1.120, 0.850, 0.174, -0.839, -0.0633, 0.249, 0.673, -0.237][i + 1]) ** 2))) AS distance
  FROM v
)
SELECT row_number() OVER (ORDER BY distance, item_id)::INTEGER AS rank, item_id, distance
FROM d ORDER BY distance, item_id LIMIT 5

-- For every item with a non-zero vector, its 20 most cosine-similar other items.
WITH v AS (
  SELECT item_id, vector, sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS len
  FROM {{item_vectors_load}}
),
l AS (SELECT * FROM v WHERE len > 0),
p AS (
  SELECT a.item_id, b.item_id AS neighbour_id,
         list_sum(list_transform(range(10), lambda i: a.vector[i + 1] * b.vector[i + 1])) / (a.len * b.len) AS similarity
  FROM l a JOIN l b ON a.item_id <> b.item_id
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbour_id) AS rank FROM p
)
SELECT item_id, rank::INTEGER AS rank, neighbour_id, least(greatest(similarity, -1.0), 1.0) AS similarity
FROM r WHERE rank <= 20

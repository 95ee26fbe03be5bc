-- The 20 unrated items most cosine-similar to the mean vector of each user's liked rows.
WITH v AS (SELECT item_id, vector::DOUBLE[10] AS e FROM {{item_vectors_load}}),
taste AS (
  SELECT user_id, list_value(avg(e[1]), avg(e[2]), avg(e[3]), avg(e[4]), avg(e[5]), avg(e[6]), avg(e[7]), avg(e[8]),
                             avg(e[9]), avg(e[10]))::DOUBLE[10] AS t
  FROM ratings JOIN v USING (item_id) WHERE rating >= 3.5 AND ts IS NOT NULL GROUP BY user_id
),
pairs AS (
  SELECT user_id, item_id, array_cosine_similarity(t, e) AS similarity
  FROM taste, v WHERE (user_id, item_id) NOT IN (SELECT (user_id, item_id) FROM ratings WHERE item_id IS NOT NULL)
),
ranked AS (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, item_id) AS rank, item_id, similarity
  FROM pairs
)
SELECT * FROM ranked WHERE rank <= 20

-- Per rated item: rows, mean and sample deviation of its non-null ratings.
WITH s AS (
  SELECT item_id, count(*) AS rating_count, count(rating)::DOUBLE AS n,
         sum(rating) AS s1, sum(rating * rating) AS s2
  FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id
)
SELECT item_id, rating_count,
       round_even(s1 / nullif(n, 0) * 100, 0) / 100 AS rating_mean,
       coalesce(CASE WHEN n > 1 THEN round_even(sqrt(greatest((n * s2 - s1 * s1) / (n * (n - 1)), 0)) * 100, 0) / 100 END, 0.0) AS rating_std
FROM s

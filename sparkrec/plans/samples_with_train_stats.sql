-- Training samples whose item statistics use only rows at or before the exact
-- 80% time cutoff, with the train/test split at that cutoff.
WITH r AS (
  SELECT user_id, item_id, rating, ts,
         CAST(CASE WHEN rating >= 3.5 THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM ratings WHERE item_id IS NOT NULL AND ts IS NOT NULL
),
c AS (
  SELECT min(ts) AS c FROM (SELECT ts, cume_dist() OVER (ORDER BY ts) AS cd FROM r) WHERE cd >= 0.8
),
st AS (
  SELECT item_id, count(*) AS item_rating_count,
         count(rating)::DOUBLE AS n, sum(rating) AS s1, sum(rating * rating) AS s2
  FROM r, c WHERE r.ts <= c.c GROUP BY item_id
),
m AS (
  SELECT item_id,
         coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(title, '^\s+|\s+$', '', 'g'),
                  '\((\d{4})\)$', 1), '') AS INTEGER), 1990) AS release_year,
         string_split(genres, '|') AS g
  FROM movies
),
j AS (
  SELECT r.*, coalesce(m.release_year, 1990) AS release_year, m.g,
         coalesce(st.item_rating_count, 0) AS item_rating_count,
         round_even(st.s1 / nullif(st.n, 0) * 100, 0) / 100 AS item_rating_mean,
         coalesce(CASE WHEN st.n > 1 THEN round_even(sqrt(greatest((st.n * st.s2 - st.s1 * st.s1)
                  / (st.n * (st.n - 1)), 0)) * 100, 0) / 100 END, 0.0) AS item_rating_std
  FROM r LEFT JOIN m USING (item_id) LEFT JOIN st USING (item_id)
),
w AS (
  SELECT *,
    count(*) OVER win AS user_rating_count,
    list(item_id) FILTER (WHERE label = 1) OVER win AS liked,
    count(release_year) OVER win::DOUBLE AS yn,
    sum(release_year::DOUBLE) OVER win AS ys1,
    sum(release_year::DOUBLE * release_year) OVER win AS ys2,
    count(rating) OVER win::DOUBLE AS rn,
    sum(rating) OVER win AS rs1,
    sum(rating * rating) OVER win AS rs2,
    list(g) FILTER (WHERE label = 1 AND g IS NOT NULL) OVER win AS liked_genres
  FROM j
  WINDOW win AS (PARTITION BY user_id ORDER BY ts, item_id, rating NULLS FIRST
                 ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
),
f AS (
  SELECT *, list_reverse(coalesce(liked, [])) AS recent,
         flatten(coalesce(liked_genres, [])) AS toks
  FROM w WHERE user_rating_count >= 2
),
ranked AS (
  SELECT f.*,
    (SELECT list(tok ORDER BY c DESC, first_pos)
     FROM (SELECT tok, count(*) AS c, min(pos) AS first_pos
           FROM (SELECT unnest(f.toks) AS tok, unnest(range(len(f.toks))) AS pos)
           GROUP BY tok)) AS top_genres
  FROM f
)
SELECT item_id, user_id, rating, ts, label, release_year,
       g[1] AS item_genre_1, g[2] AS item_genre_2, g[3] AS item_genre_3,
       item_rating_count, item_rating_mean, item_rating_std,
       recent[1] AS recent_item_1, recent[2] AS recent_item_2, recent[3] AS recent_item_3,
       recent[4] AS recent_item_4, recent[5] AS recent_item_5,
       user_rating_count,
       CAST(trunc(ys1 / nullif(yn, 0)) AS INTEGER) AS user_year_mean,
       CASE WHEN yn > 1 THEN round_even(sqrt(greatest((yn * ys2 - ys1 * ys1) / (yn * (yn - 1)), 0)) * 100, 0) / 100 END AS user_year_std,
       round_even(rs1 / nullif(rn, 0) * 100, 0) / 100 AS user_rating_mean,
       CASE WHEN rn > 1 THEN round_even(sqrt(greatest((rn * rs2 - rs1 * rs1) / (rn * (rn - 1)), 0)) * 100, 0) / 100 END AS user_rating_std,
       top_genres[1] AS user_genre_1, top_genres[2] AS user_genre_2, top_genres[3] AS user_genre_3,
       top_genres[4] AS user_genre_4, top_genres[5] AS user_genre_5,
       CASE WHEN ts <= (SELECT c FROM c) THEN 'train' ELSE 'test' END AS split
FROM ranked

-- Four dot products between item, user, item-genre and user-genre vectors per sample.
WITH v AS (SELECT * FROM {{item_vectors_load}}),
g AS (
  SELECT genre, list_transform(range(10), lambda i: avg_v[i + 1]) AS vector FROM (
    SELECT string_split(m.genres, '|')[1] AS genre,
           [avg(v.vector[1]), avg(v.vector[2]), avg(v.vector[3]), avg(v.vector[4]), avg(v.vector[5]),
            avg(v.vector[6]), avg(v.vector[7]), avg(v.vector[8]), avg(v.vector[9]), avg(v.vector[10])] AS avg_v
    FROM movies m JOIN v USING (item_id)
    WHERE m.genres IS NOT NULL
    GROUP BY 1)
),
j AS (
  SELECT s.user_id, s.ts, s.item_id, s.rating,
         coalesce(c.vector, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) AS it,
         list_filter([h1.vector, h2.vector, h3.vector, h4.vector, h5.vector], lambda e: e IS NOT NULL) AS hs,
         coalesce(h1.vector, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) AS h1,
         coalesce(gi.vector, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) AS ig, coalesce(gu.vector, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) AS ug
  FROM {{training_samples}} s
  LEFT JOIN v c ON c.item_id = s.item_id
  LEFT JOIN v h1 ON h1.item_id = s.recent_item_1
  LEFT JOIN v h2 ON h2.item_id = s.recent_item_2
  LEFT JOIN v h3 ON h3.item_id = s.recent_item_3
  LEFT JOIN v h4 ON h4.item_id = s.recent_item_4
  LEFT JOIN v h5 ON h5.item_id = s.recent_item_5
  LEFT JOIN g gi ON gi.genre = s.item_genre_1
  LEFT JOIN g gu ON gu.genre = s.user_genre_1
),
p AS (
  SELECT *, CASE WHEN len(hs) = 0 THEN [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
                 ELSE list_transform(range(10), lambda d: list_sum(list_transform(hs, lambda e: e[d + 1])) / len(hs)) END AS us
  FROM j
)
SELECT user_id, ts, item_id, rating,
       list_sum(list_transform(range(10), lambda i: it[i + 1] * us[i + 1])) AS dot_item_user,
       list_sum(list_transform(range(10), lambda i: ig[i + 1] * ug[i + 1])) AS dot_genre_genre,
       list_sum(list_transform(range(10), lambda i: ig[i + 1] * us[i + 1])) AS dot_genre_user,
       list_sum(list_transform(range(10), lambda i: it[i + 1] * ug[i + 1])) AS dot_item_genre
FROM p

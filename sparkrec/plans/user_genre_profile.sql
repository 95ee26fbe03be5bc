-- Per user: liked rows and the five most frequent genre tokens of liked items.
WITH l AS (
  SELECT user_id, item_id, ts FROM ratings
  WHERE rating >= 3.5 AND item_id IS NOT NULL AND ts IS NOT NULL
),
t AS (
  SELECT l.user_id, l.ts, l.item_id, g.pos, g.genre
  FROM l JOIN (SELECT item_id, unnest(string_split(genres, '|')) AS genre,
                      unnest(range(len(string_split(genres, '|')))) AS pos
               FROM movies WHERE genres IS NOT NULL) g USING (item_id)
),
c AS (
  SELECT user_id, genre, count(*) AS n, min((ts, item_id, pos)) AS first_seen
  FROM t GROUP BY user_id, genre
),
r AS (
  SELECT user_id, list(genre ORDER BY n DESC, first_seen) AS gs FROM c GROUP BY user_id
)
SELECT l.user_id, count(*) AS liked_count,
       any_value(r.gs)[1] AS genre_1, any_value(r.gs)[2] AS genre_2, any_value(r.gs)[3] AS genre_3,
       any_value(r.gs)[4] AS genre_4, any_value(r.gs)[5] AS genre_5
FROM l LEFT JOIN r USING (user_id)
GROUP BY l.user_id

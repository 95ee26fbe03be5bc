-- Seven numerics (null as 0) followed by the candidate item's vector (or zeros).
WITH v AS (SELECT * FROM {{item_vectors_load}})
SELECT s.user_id, s.ts, s.item_id, s.rating,
       list_concat([coalesce(s.release_year, 0)::DOUBLE, coalesce(s.item_rating_count, 0)::DOUBLE,
                    coalesce(s.item_rating_mean, 0), coalesce(s.item_rating_std, 0),
                    coalesce(s.user_rating_count, 0)::DOUBLE, coalesce(s.user_rating_mean, 0),
                    coalesce(s.user_rating_std, 0)], coalesce(v.vector, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0])) AS features
FROM {{training_samples}} s LEFT JOIN v USING (item_id)

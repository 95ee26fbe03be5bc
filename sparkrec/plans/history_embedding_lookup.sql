-- Candidate and history-slot vectors per sample, zeros for padding or unknown ids.
WITH v AS (SELECT * FROM {{item_vectors_load}})
SELECT s.user_id, s.ts, s.item_id, s.rating,
       coalesce(c.vector, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) AS item_vector,
       [coalesce(h1.vector, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]), coalesce(h2.vector, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]), coalesce(h3.vector, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]),
        coalesce(h4.vector, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]), coalesce(h5.vector, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0])] AS history_vectors
FROM {{training_samples}} s
LEFT JOIN v c ON c.item_id = s.item_id
LEFT JOIN v h1 ON h1.item_id = s.recent_item_1
LEFT JOIN v h2 ON h2.item_id = s.recent_item_2
LEFT JOIN v h3 ON h3.item_id = s.recent_item_3
LEFT JOIN v h4 ON h4.item_id = s.recent_item_4
LEFT JOIN v h5 ON h5.item_id = s.recent_item_5

-- Liked items per user in numeric time order, ties by item id.
SELECT user_id, list(item_id ORDER BY ts, item_id) AS items,
       array_to_string(list(item_id::VARCHAR ORDER BY ts, item_id), ' ') AS items_text
FROM ratings
WHERE rating >= 3.5 AND item_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id

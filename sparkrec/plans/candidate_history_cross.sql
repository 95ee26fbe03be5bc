-- 10,000-bucket MD5 hash of (candidate item, newest liked item or 0), seed 7.
SELECT user_id, ts, item_id, rating,
       (('0x' || substr(md5('7:' || item_id::VARCHAR || ':' || coalesce(recent_item_1, 0)::VARCHAR), 1, 8))::BIGINT % 10000) AS cross_bucket
FROM {{training_samples}}

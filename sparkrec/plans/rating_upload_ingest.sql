-- Valid uploaded rating lines as typed ratings, one row per (file_name, line_no).
WITH l AS (
  SELECT file_name, line_no,
         CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS t0
  FROM rating_uploads
),
c AS (
  SELECT file_name, line_no,
         CASE WHEN ends_with(t0, chr(13)) THEN substr(t0, 1, length(t0) - 1) ELSE t0 END AS t
  FROM l
),
f AS (
  SELECT file_name, line_no, t, string_split(t, ',') AS fs FROM c
),
p AS (
  SELECT file_name, line_no, t, fs,
         list_transform(fs, lambda x: regexp_replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), '^"(.*)"$', '\1')) AS v
  FROM f
),
typed AS (
  SELECT file_name, line_no, t, fs, len(fs) AS n,
         CASE WHEN regexp_full_match(v[1], '[+-]?\d+') THEN TRY_CAST(v[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(v[2], '[+-]?\d+') THEN TRY_CAST(v[2] AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(v[3], '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(v[3] AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(v[4], '[+-]?\d+') THEN TRY_CAST(v[4] AS BIGINT) END AS ts
  FROM p
),
ok AS (
  SELECT * FROM typed
  WHERE trim(t) <> ''
    AND list_transform(fs, lambda x: lower(trim(x))) <> ['userid', 'movieid', 'rating', 'timestamp']
    AND n = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
    AND ts IS NOT NULL AND ts > 0
)
SELECT file_name, line_no, any_value(user_id) AS user_id, any_value(item_id) AS item_id,
       any_value(rating) AS rating, any_value(ts) AS ts
FROM ok GROUP BY file_name, line_no

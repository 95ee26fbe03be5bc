-- Headerless CSV lines: label then pixels; test rows carry pixels only; nulls are empty fields.
WITH d AS (
  SELECT split_part(file_name, '/', 1) AS split, file_name, line_no, label,
         list_value(*COLUMNS('^px_\d{3}$')) AS px
  FROM digits
)
SELECT split, file_name, line_no,
       array_to_string(list_transform(
         CASE WHEN split = 'test' THEN px::VARCHAR[] ELSE list_concat([label::VARCHAR], px::VARCHAR[]) END,
         lambda x: coalesce(x, '')), ',') AS line
FROM d

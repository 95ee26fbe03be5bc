-- Digit rows reshaped into 28 rows of 28 pixels (row-major).
WITH d AS (SELECT file_name, line_no, label, list_value(*COLUMNS('^px_\d{3}$'))::INTEGER[] AS px FROM digits)
SELECT file_name, line_no, label,
       list_transform(range(28), lambda r: px[r * 28 + 1:r * 28 + 28]) AS grid
FROM d

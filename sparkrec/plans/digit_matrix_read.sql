-- Digit rows as split, label and the 784 pixels as an unscaled double array.
SELECT split_part(file_name, '/', 1) AS split, file_name, line_no, label,
       list_value(*COLUMNS('^px_\d{3}$'))::DOUBLE[] AS features
FROM digits

-- All rating rows as delivered.
SELECT count(*) AS n_rows FROM ratings

-- Rows per rating value and their share of all rows.
SELECT rating, count(*) AS rating_count, count(*) / (SELECT count(*) FROM ratings)::DOUBLE AS share
FROM ratings GROUP BY rating

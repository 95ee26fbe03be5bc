-- Catalogue items parsed once: clean title, release year, first three genres.
SELECT item_id,
       regexp_replace(regexp_replace(regexp_replace(title, '^\s+|\s+$', '', 'g'), '\s*\(\d{4}\)$', ''), '^\s+|\s+$', '', 'g') AS title_clean,
       coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(title, '^\s+|\s+$', '', 'g'), '\((\d{4})\)$', 1), '') AS INTEGER), 1990) AS release_year,
       string_split(genres, '|')[1] AS genre_1,
       string_split(genres, '|')[2] AS genre_2,
       string_split(genres, '|')[3] AS genre_3
FROM movies

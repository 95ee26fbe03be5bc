-- Valid lines of the embedding file: id, colon, ten finite decimal numbers; one row per id.
WITH t AS (
  SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM item_vector_lines
),
v AS (
  SELECT DISTINCT t FROM t
  WHERE regexp_full_match(t, '\d+:[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?( [-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?){9}')
),
p AS (SELECT split_part(t, ':', 1)::BIGINT AS item_id, t FROM v),
ok AS (SELECT item_id FROM p GROUP BY item_id HAVING count(*) = 1)
SELECT p.item_id, list_transform(string_split(split_part(p.t, ':', 2), ' '), lambda x: x::DOUBLE) AS vector
FROM p JOIN ok USING (item_id)

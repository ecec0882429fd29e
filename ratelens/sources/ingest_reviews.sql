-- Review lines split at every ';' into five fields, empty fields null; no line is rejected.
WITH l AS (
  SELECT path, line_no, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS t
  FROM landed_lines WHERE path LIKE '%hotel-review.csv'
), f AS (
  SELECT path, line_no, string_split(t, ';') AS p FROM l WHERE t <> ''
)
SELECT path, line_no,
       CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS id,
       nullif(p[2], '') AS comment, nullif(p[3], '') AS category,
       nullif(p[4], '') AS aspect, nullif(p[5], '') AS sentiment
FROM f

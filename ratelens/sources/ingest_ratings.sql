-- Rating lines of both files: user, movie, rating, ts split at the first three commas.
WITH l AS (
  SELECT path, line_no, regexp_replace(line, '^' || chr(65279), '') AS t
  FROM landed_lines WHERE path LIKE '%ratings_1.txt' OR path LIKE '%ratings_2.txt'
), f AS (
  SELECT path, line_no,
         regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),([^,]*),(.*)$', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),([^,]*),(.*)$', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
         regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),([^,]*),(.*)$', 3), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
         regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),([^,]*),(.*)$', 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4
  FROM l WHERE NOT regexp_full_match(t, '[\x00-\x20]*') AND regexp_matches(t, '^[^,]*,[^,]*,[^,]*,')
)
SELECT path, line_no, TRY_CAST(f1 AS BIGINT) AS user_id, TRY_CAST(f2 AS BIGINT) AS movie_id,
       TRY_CAST(f3 AS DOUBLE) AS rating, TRY_CAST(f4 AS BIGINT) AS ts
FROM f
WHERE regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL
  AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL
  AND regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(f3 AS DOUBLE))
  AND regexp_full_match(f4, '[+-]?[0-9]+') AND TRY_CAST(f4 AS BIGINT) IS NOT NULL

-- Occupation lines: id and name split at the first comma only.
WITH l AS (
  SELECT path, line_no, regexp_replace(line, '^' || chr(65279), '') AS t
  FROM landed_lines WHERE path LIKE '%occupation.txt'
), f AS (
  SELECT path, line_no,
         regexp_replace(regexp_extract(t, '^([^,]*),(.*)$', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(regexp_extract(t, '^([^,]*),(.*)$', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
  FROM l WHERE NOT regexp_full_match(t, '[\x00-\x20]*') AND regexp_matches(t, ',')
)
SELECT path, line_no, TRY_CAST(f1 AS BIGINT) AS occupation_id, f2 AS occupation
FROM f WHERE regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL

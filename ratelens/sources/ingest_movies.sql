-- Movie lines: id, title, genres split at the first two commas; malformed lines give no row.
WITH l AS (
  SELECT path, line_no, regexp_replace(line, '^' || chr(65279), '') AS t
  FROM landed_lines WHERE path LIKE '%movies.txt'
), f AS (
  SELECT path, line_no,
         regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),(.*)$', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),(.*)$', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
         regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),(.*)$', 3), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
  FROM l WHERE NOT regexp_full_match(t, '[\x00-\x20]*') AND regexp_matches(t, '^[^,]*,[^,]*,')
)
SELECT path, line_no, TRY_CAST(f1 AS BIGINT) AS movie_id, f2 AS title,
       list_filter(list_transform(string_split(f3, '|'), lambda g: regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda g: g <> '') AS genres
FROM f WHERE regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL

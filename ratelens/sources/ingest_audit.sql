-- Per landed file: lines, blank lines, loaded lines and rejected lines.
WITH l AS (
  SELECT line_id, path, line_no, line, regexp_replace(line, '^' || chr(65279), '') AS t,
         CASE WHEN path LIKE '%movies.txt' THEN 'movies'
              WHEN path LIKE '%ratings_1.txt' OR path LIKE '%ratings_2.txt' THEN 'ratings'
              WHEN path LIKE '%users.txt' THEN 'users'
              WHEN path LIKE '%occupation.txt' THEN 'occupations'
              WHEN path LIKE '%hotel-review.csv' THEN 'reviews'
              WHEN path LIKE '%stopwords.txt' THEN 'stopwords' END AS kind
  FROM landed_lines
), s AS (
  SELECT line_id, path, line_no, line, kind,
    CASE
      WHEN kind IN ('reviews', 'stopwords') THEN
        CASE WHEN regexp_replace(t, '\r$', '') = '' THEN 'blank' ELSE 'loaded' END
      WHEN regexp_full_match(t, '[\x00-\x20]*') THEN 'blank'
      WHEN kind = 'movies' THEN
        CASE WHEN NOT regexp_matches(t, '^[^,]*,[^,]*,') THEN 'too_few_fields'
             WHEN NOT (regexp_full_match(regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),(.*)$', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),(.*)$', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL) THEN 'bad_number' ELSE 'loaded' END
      WHEN kind = 'ratings' THEN
        CASE WHEN NOT regexp_matches(t, '^[^,]*,[^,]*,[^,]*,') THEN 'too_few_fields'
             WHEN NOT ((regexp_full_match(regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),([^,]*),(.*)$', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),([^,]*),(.*)$', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL) AND (regexp_full_match(regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),([^,]*),(.*)$', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),([^,]*),(.*)$', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL) AND (regexp_full_match(regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),([^,]*),(.*)$', 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),([^,]*),(.*)$', 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL)
                       AND regexp_full_match(regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),([^,]*),(.*)$', 3), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),([^,]*),(.*)$', 3), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)), false)) THEN 'bad_number'
             ELSE 'loaded' END
      WHEN kind = 'users' THEN
        CASE WHEN NOT regexp_matches(t, '^[^,]*,[^,]*,[^,]*,[^,]*,') THEN 'too_few_fields'
             WHEN NOT ((regexp_full_match(regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),([^,]*),([^,]*),(.*)$', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),([^,]*),([^,]*),(.*)$', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL) AND (regexp_full_match(regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),([^,]*),([^,]*),(.*)$', 3), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),([^,]*),([^,]*),(.*)$', 3), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) IS NOT NULL) AND (regexp_full_match(regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),([^,]*),([^,]*),(.*)$', 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(regexp_extract(t, '^([^,]*),([^,]*),([^,]*),([^,]*),(.*)$', 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL)) THEN 'bad_number'
             ELSE 'loaded' END
      WHEN kind = 'occupations' THEN
        CASE WHEN NOT regexp_matches(t, ',') THEN 'too_few_fields'
             WHEN NOT (regexp_full_match(regexp_replace(regexp_extract(t, '^([^,]*),(.*)$', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(regexp_extract(t, '^([^,]*),(.*)$', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL) THEN 'bad_number' ELSE 'loaded' END
      ELSE 'unknown_file'
    END AS status
  FROM l
)
SELECT path, count(*) AS n_lines,
       count(*) FILTER (WHERE status = 'blank') AS n_blank,
       count(*) FILTER (WHERE status = 'loaded') AS n_loaded,
       count(*) FILTER (WHERE status IN ('too_few_fields', 'bad_number', 'unknown_file')) AS n_rejected
FROM s GROUP BY path

-- Mean and count per movie from landed lines; rating lines need a movie and a rating only.
WITH l AS (
  SELECT path, line_no, string_split(regexp_replace(line, '^' || chr(65279), ''), ',') AS f FROM landed_lines
), t AS (
  SELECT path, line_no, list_transform(f, lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f FROM l
), m AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS movie_id, path, line_no,
         f[2] AS title
  FROM t WHERE path LIKE '%movies.txt' AND len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+')
), titles AS (
  SELECT movie_id, title FROM m WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY path DESC, line_no DESC) = 1
), r AS (
  SELECT TRY_CAST(f[2] AS BIGINT) AS movie_id, TRY_CAST(f[3] AS DOUBLE) AS rating
  FROM t WHERE (path LIKE '%ratings_1.txt' OR path LIKE '%ratings_2.txt') AND len(f) >= 3
    AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
), s AS (
  SELECT movie_id, avg(rating) AS mean, count(*) AS n FROM r
  WHERE movie_id IS NOT NULL AND isfinite(rating) GROUP BY movie_id
)
SELECT movie_id, coalesce(title, '') AS title, coalesce(mean, 0.0) AS avg_rating, coalesce(n, 0) AS n_ratings
FROM titles FULL JOIN s USING (movie_id)

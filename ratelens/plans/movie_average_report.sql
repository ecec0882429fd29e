-- Per listed or rated movie by id, half-up means, then the best-movie line or the 'no movie' lines.
WITH t AS (
  SELECT movie_id, avg(rating) AS a, count(rating) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
), s AS (
  SELECT coalesce(t.movie_id, m.movie_id) AS movie_id,
         coalesce(regexp_replace(m.title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS title,
         coalesce(t.a, 0.0) AS a, coalesce(t.n, 0) AS n
  FROM t FULL OUTER JOIN movies m ON t.movie_id = m.movie_id
), best AS (
  SELECT * FROM (SELECT * FROM s WHERE n >= 5 ORDER BY a DESC, movie_id LIMIT 1) WHERE a > 0
), lines AS (
  SELECT 1 AS sec, movie_id AS k, title || chr(9) || 'Average rating: ' || CAST(round(CAST(CAST(a AS VARCHAR) AS DECIMAL(38,17)), 2) AS DECIMAL(38,2))::VARCHAR || ' (Total ratings: ' || CAST(n AS VARCHAR) || ')' AS line FROM s
  UNION ALL
  SELECT 2, 0, title || chr(9) || 'is the highest rated movie with an average rating of ' || CAST(round(CAST(CAST(a AS VARCHAR) AS DECIMAL(38,17)), 2) AS DECIMAL(38,2))::VARCHAR || ' among movies with at least 5 ratings.' FROM best
  UNION ALL
  SELECT 2, k, line FROM (VALUES (0, ''), (1, 'No movie with at least 5 ratings found.' || chr(9))) v(k, line)
  WHERE NOT EXISTS (SELECT 1 FROM best)
)
SELECT row_number() OVER (ORDER BY sec, k) AS line_no, line FROM lines

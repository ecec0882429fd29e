-- Best movie over listed or rated ids with at least five ratings, kept if its mean is above 0.
WITH t AS (
  SELECT movie_id, avg(rating) AS a, count(rating) AS n
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
), s AS (
  SELECT coalesce(t.movie_id, m.movie_id) AS movie_id,
         coalesce(regexp_replace(m.title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS title,
         coalesce(t.a, 0.0) AS avg_rating, coalesce(t.n, 0) AS n_ratings
  FROM t FULL OUTER JOIN movies m ON t.movie_id = m.movie_id
), best AS (
  SELECT * FROM s WHERE n_ratings >= 5 ORDER BY avg_rating DESC, movie_id LIMIT 1
)
SELECT * FROM best WHERE avg_rating > 0

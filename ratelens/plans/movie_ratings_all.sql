-- Mean and count for every movie id listed or rated; unrated 0.0 / 0, unknown title ''.
WITH t AS (
  SELECT movie_id, avg(rating) AS a, count(rating) AS n
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
)
SELECT coalesce(t.movie_id, m.movie_id) AS movie_id,
       coalesce(regexp_replace(m.title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS title,
       coalesce(t.a, 0.0) AS avg_rating,
       coalesce(t.n, 0) AS n_ratings
FROM t FULL OUTER JOIN movies m ON t.movie_id = m.movie_id

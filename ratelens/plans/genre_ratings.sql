-- Mean and count per stripped, non-empty genre piece; each rating counts toward every piece.
WITH g AS (
  SELECT movie_id, regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies WHERE genres IS NOT NULL)
)
SELECT g.genre, avg(r.rating) AS avg_rating, count(r.rating) AS n_ratings
FROM ratings r JOIN g ON r.movie_id = g.movie_id
WHERE r.rating IS NOT NULL AND g.genre <> ''
GROUP BY g.genre

-- Mean and count per genre piece exactly as split on '|', empty and padded pieces included.
WITH g AS (
  SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL
)
SELECT g.genre, avg(r.rating) AS avg_rating, count(r.rating) AS n_ratings
FROM ratings r JOIN g ON r.movie_id = g.movie_id
WHERE r.rating IS NOT NULL
GROUP BY g.genre

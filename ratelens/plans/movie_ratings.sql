-- Mean and count for movies both listed and rated; title as stored.
SELECT r.movie_id, m.title, avg(r.rating) AS avg_rating, count(r.rating) AS n_ratings
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating IS NOT NULL
GROUP BY r.movie_id, m.title

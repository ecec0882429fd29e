-- Best listed movie with at least five ratings; lowest id on ties.
SELECT r.movie_id, m.title, avg(r.rating) AS avg_rating, count(r.rating) AS n_ratings
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating IS NOT NULL
GROUP BY r.movie_id, m.title
HAVING count(r.rating) >= 5
ORDER BY avg_rating DESC, movie_id
LIMIT 1

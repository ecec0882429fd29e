-- Mean and count per movie and gender value as stored.
SELECT r.movie_id, u.gender, avg(r.rating) AS avg_rating, count(r.rating) AS n_ratings
FROM ratings r JOIN users u ON r.user_id = u.user_id
WHERE r.rating IS NOT NULL
GROUP BY r.movie_id, u.gender

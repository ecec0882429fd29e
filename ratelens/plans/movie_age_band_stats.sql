-- Mean and count per movie and age band; negative ages in 0-18, null ages dropped.
SELECT r.movie_id,
       CASE WHEN u.age <= 18 THEN '0-18' WHEN u.age <= 35 THEN '18-35'
            WHEN u.age <= 50 THEN '35-50' ELSE '50+' END AS age_band,
       avg(r.rating) AS avg_rating, count(r.rating) AS n_ratings
FROM ratings r JOIN users u ON r.user_id = u.user_id
WHERE r.rating IS NOT NULL AND u.age IS NOT NULL
GROUP BY 1, 2

-- Mean and count per occupation name of the rater; missing names become Occupation_<id> / Occupation_None.
SELECT coalesce(o.occupation, 'Occupation_' || coalesce(CAST(u.occupation_id AS VARCHAR), 'None')) AS occupation,
       avg(r.rating) AS avg_rating, count(r.rating) AS n_ratings
FROM ratings r JOIN users u ON r.user_id = u.user_id
LEFT JOIN occupations o ON u.occupation_id = o.occupation_id
WHERE r.rating IS NOT NULL
GROUP BY 1

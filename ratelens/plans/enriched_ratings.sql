-- Every rating of a listed user and movie with title, gender, age band and occupation.
SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, u.gender,
       CASE WHEN u.age <= 18 THEN '0-18' WHEN u.age <= 35 THEN '18-35'
            WHEN u.age <= 50 THEN '35-50' WHEN u.age > 50 THEN '50+' END AS age_band,
       coalesce(o.occupation, 'Occupation_' || CAST(u.occupation_id AS VARCHAR)) AS occupation
FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id
LEFT JOIN occupations o ON u.occupation_id = o.occupation_id

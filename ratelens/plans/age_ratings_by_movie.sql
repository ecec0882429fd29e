-- Mean per movie id and age band; negative ages in 0-18; unlisted movies titled N/A.
WITH x AS (
  SELECT r.movie_id,
         CASE WHEN u.age <= 18 THEN '0-18' WHEN u.age <= 35 THEN '18-35'
              WHEN u.age <= 50 THEN '35-50' WHEN u.age > 50 THEN '50+' END AS band,
         r.rating
  FROM ratings r JOIN users u ON r.user_id = u.user_id
  WHERE r.rating IS NOT NULL
), a AS (
  SELECT movie_id,
         avg(CASE WHEN band = '0-18' THEN rating END) AS avg_0_18,
         avg(CASE WHEN band = '18-35' THEN rating END) AS avg_18_35,
         avg(CASE WHEN band = '35-50' THEN rating END) AS avg_35_50,
         avg(CASE WHEN band = '50+' THEN rating END) AS avg_50_plus
  FROM x GROUP BY movie_id
)
SELECT a.movie_id, CASE WHEN m.movie_id IS NULL THEN 'N/A' ELSE m.title END AS title,
       avg_0_18, avg_18_35, avg_35_50, avg_50_plus
FROM a LEFT JOIN movies m ON a.movie_id = m.movie_id

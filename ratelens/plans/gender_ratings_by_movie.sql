-- Male / female means per movie id; unlisted movies titled N/A; empty segments null.
WITH x AS (
  SELECT r.movie_id,
         avg(CASE WHEN u.gender = 'M' THEN r.rating END) AS male_avg,
         avg(CASE WHEN u.gender = 'F' THEN r.rating END) AS female_avg
  FROM ratings r JOIN users u ON r.user_id = u.user_id
  WHERE r.rating IS NOT NULL GROUP BY r.movie_id
)
SELECT x.movie_id, CASE WHEN m.movie_id IS NULL THEN 'N/A' ELSE m.title END AS title, male_avg, female_avg
FROM x LEFT JOIN movies m ON x.movie_id = m.movie_id

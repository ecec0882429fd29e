-- Male / female means per stripped title (equal titles merged), 0.0 when a segment is empty.
WITH x AS (
  SELECT coalesce(regexp_replace(m.title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS title,
         regexp_replace(u.gender, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS g, r.rating
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id
  WHERE r.rating IS NOT NULL
)
SELECT title,
       coalesce(avg(CASE WHEN g = 'M' THEN rating END), 0.0) AS male_avg,
       coalesce(avg(CASE WHEN g = 'F' THEN rating END), 0.0) AS female_avg
FROM x GROUP BY title

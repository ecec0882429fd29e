-- One line per stripped title in binary order with male and female means, 0.00 when empty, half-up.
WITH x AS (SELECT coalesce(regexp_replace(m.title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS title, regexp_replace(u.gender, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS g, r.rating FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id WHERE r.rating IS NOT NULL), s AS (
  SELECT title, coalesce(avg(CASE WHEN g = 'M' THEN rating END), 0.0) AS m,
         coalesce(avg(CASE WHEN g = 'F' THEN rating END), 0.0) AS f
  FROM x GROUP BY title
)
SELECT row_number() OVER (ORDER BY title) AS line_no,
       title || chr(9) || 'Male_Average_Rating: ' || CAST(round(CAST(CAST(m AS VARCHAR) AS DECIMAL(38,17)), 2) AS DECIMAL(38,2))::VARCHAR || ', Female_Average_Rating: ' || CAST(round(CAST(CAST(f AS VARCHAR) AS DECIMAL(38,17)), 2) AS DECIMAL(38,2))::VARCHAR AS line
FROM s

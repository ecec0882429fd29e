-- Heading, then one line per movie id with male and female means (half-even), N/A when empty or unlisted.
WITH s AS (
  SELECT r.movie_id, avg(CASE WHEN u.gender = 'M' THEN r.rating END) AS m, avg(CASE WHEN u.gender = 'F' THEN r.rating END) AS f
  FROM ratings r JOIN users u ON r.user_id = u.user_id WHERE r.rating IS NOT NULL GROUP BY r.movie_id
), lines AS (
  SELECT 0 AS sec, 0 AS k, '--- DIEM TRUNG BINH THEO PHIM VA GIOI TINH ---' AS line
  UNION ALL
  SELECT 1, s.movie_id,
         CASE WHEN mv.movie_id IS NULL THEN 'N/A' ELSE coalesce(mv.title, '') END || chr(9) ||
         'Male_Average_Rating: ' || coalesce(printf('%.2f', m), 'N/A') || ', Female_Average_Rating: ' || coalesce(printf('%.2f', f), 'N/A')
  FROM s LEFT JOIN movies mv ON s.movie_id = mv.movie_id
)
SELECT row_number() OVER (ORDER BY sec, k) AS line_no, line FROM lines

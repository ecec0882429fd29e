-- Heading, then one line per movie id with the four age-band means (half-even), NA when empty, N/A when unlisted.
WITH x AS (
  SELECT r.movie_id,
         CASE WHEN u.age <= 18 THEN 0 WHEN u.age <= 35 THEN 1 WHEN u.age <= 50 THEN 2 WHEN u.age > 50 THEN 3 END AS band,
         r.rating
  FROM ratings r JOIN users u ON r.user_id = u.user_id WHERE r.rating IS NOT NULL
), s AS (
  SELECT movie_id, avg(CASE WHEN band = 0 THEN rating END) AS b0, avg(CASE WHEN band = 1 THEN rating END) AS b1,
         avg(CASE WHEN band = 2 THEN rating END) AS b2, avg(CASE WHEN band = 3 THEN rating END) AS b3
  FROM x GROUP BY movie_id
), lines AS (
  SELECT 0 AS sec, 0 AS k, '--- DIEM TRUNG BINH THEO PHIM VA NHOM TUOI ---' AS line
  UNION ALL
  SELECT 1, s.movie_id,
         CASE WHEN mv.movie_id IS NULL THEN 'N/A' ELSE coalesce(mv.title, '') END || chr(9) ||
         '[0-18: ' || coalesce(printf('%.2f', b0), 'NA') || ', 18-35: ' || coalesce(printf('%.2f', b1), 'NA')
         || ', 35-50: ' || coalesce(printf('%.2f', b2), 'NA') || ', 50+: ' || coalesce(printf('%.2f', b3), 'NA') || ']'
  FROM s LEFT JOIN movies mv ON s.movie_id = mv.movie_id
)
SELECT row_number() OVER (ORDER BY sec, k) AS line_no, line FROM lines

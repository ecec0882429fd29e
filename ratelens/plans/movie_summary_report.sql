-- Heading, one line per listed and rated movie by id (half-even), then the best movie with at least five ratings.
WITH s AS (
  SELECT r.movie_id, any_value(m.title) AS title, avg(r.rating) AS a, count(r.rating) AS n
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id WHERE r.rating IS NOT NULL GROUP BY r.movie_id
), best AS (
  SELECT * FROM s WHERE n >= 5 ORDER BY a DESC, movie_id LIMIT 1
), lines AS (
  SELECT 0 AS sec, 0 AS k, '--- DANH SÁCH PHIM - ĐÁNH GIÁ TRUNG BÌNH - SỐ LƯỢNG ĐÁNH GIÁ ---' AS line
  UNION ALL
  SELECT 1, movie_id, 'MovieID: ' || CAST(movie_id AS VARCHAR) || ', Title: ' || coalesce(title, '') || ', Avg: ' || printf('%.2f', a) || ', Count: ' || CAST(n AS VARCHAR) FROM s
  UNION ALL
  SELECT 2, k, line FROM (VALUES (0, ''), (1, '--- PHIM CÓ ĐIỂM TRUNG BÌNH CAO NHAT (>= 5 LUOT DANH GIA) ---')) v(k, line)
  WHERE EXISTS (SELECT 1 FROM best)
  UNION ALL
  SELECT 2, 2, 'Title: ' || coalesce(title, '') || ', ĐIỂM TRUNG BÌNH: ' || printf('%.2f', a) || ', SỐ LƯỢNG ĐÁNH GIÁ: ' || CAST(n AS VARCHAR) FROM best
)
SELECT row_number() OVER (ORDER BY sec, k) AS line_no, line FROM lines

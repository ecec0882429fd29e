-- Heading, then one line per genre piece as split, by mean descending then genre, half-even means.
WITH g AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL), s AS (
  SELECT g.genre, avg(r.rating) AS a, count(r.rating) AS n
  FROM ratings r JOIN g ON r.movie_id = g.movie_id WHERE r.rating IS NOT NULL GROUP BY g.genre
), lines AS (
  SELECT 0 AS sec, NULL::DOUBLE AS a, NULL::VARCHAR AS genre, '--- DIEM TRUNG BINH THEO THE LOAI ---' AS line
  UNION ALL
  SELECT 1, a, genre, 'Genre: ' || genre || ', AvgRating: ' || printf('%.2f', a) || ', Count: ' || CAST(n AS VARCHAR) FROM s
)
SELECT row_number() OVER (ORDER BY sec, a DESC, genre) AS line_no, line FROM lines

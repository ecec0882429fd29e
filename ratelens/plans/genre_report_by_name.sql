-- One line per stripped, non-empty genre in binary order, half-up means.
WITH g AS (SELECT movie_id, regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies WHERE genres IS NOT NULL)), s AS (
  SELECT g.genre, avg(r.rating) AS a, count(r.rating) AS n
  FROM ratings r JOIN g ON r.movie_id = g.movie_id WHERE r.rating IS NOT NULL AND g.genre <> '' GROUP BY g.genre
)
SELECT row_number() OVER (ORDER BY genre) AS line_no,
       genre || chr(9) || 'Average rating: ' || CAST(round(CAST(CAST(a AS VARCHAR) AS DECIMAL(38,17)), 2) AS DECIMAL(38,2))::VARCHAR || ' (Total ratings: ' || CAST(n AS VARCHAR) || ')' AS line
FROM s

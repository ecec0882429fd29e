-- Mean and count per stripped genre piece and UTC year.
WITH g AS (
  SELECT movie_id, regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies WHERE genres IS NOT NULL)
)
SELECT g.genre, CAST(year(DATE '1970-01-01' + CAST(floor(r.ts / 86400.0) AS INTEGER)) AS INTEGER) AS year,
       avg(r.rating) AS avg_rating, count(r.rating) AS n_ratings
FROM ratings r JOIN g ON r.movie_id = g.movie_id
WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL AND g.genre <> ''
GROUP BY 1, 2

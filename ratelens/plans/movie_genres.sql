-- One row per stripped, non-empty genre piece with its rank among the kept pieces.
WITH p AS (
  SELECT movie_id, regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genre, i
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece,
               generate_subscripts(string_split(genres, '|'), 1) AS i
        FROM movies WHERE genres IS NOT NULL)
)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY i) AS INTEGER) AS piece_no, genre
FROM p WHERE genre <> ''

-- Ratings rows of an unlisted user or an unlisted movie, with a flag for each.
SELECT r.user_id, r.movie_id, r.rating, r.ts, r.source_file,
       u.user_id IS NULL AS unknown_user, m.movie_id IS NULL AS unknown_movie
FROM ratings r LEFT JOIN users u ON r.user_id = u.user_id LEFT JOIN movies m ON r.movie_id = m.movie_id
WHERE u.user_id IS NULL OR m.movie_id IS NULL

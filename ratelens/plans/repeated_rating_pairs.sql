-- (user, movie) pairs with two or more rows.
SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT rating) AS n_distinct_ratings,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id, movie_id HAVING count(*) >= 2

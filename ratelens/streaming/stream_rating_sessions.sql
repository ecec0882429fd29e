WITH latest AS (SELECT delivery_no, max(ts) AS latest FROM rating_arrivals WHERE rating IS NOT NULL GROUP BY delivery_no),
limits AS (SELECT delivery_no, max(latest) OVER (ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2592000 AS earliest FROM latest),
timely AS (
  SELECT user_id, movie_id, ts FROM rating_arrivals JOIN limits USING (delivery_no)
  WHERE rating IS NOT NULL AND ts <> 0 AND (earliest IS NULL OR ts >= earliest)
),
cut AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800, true)::INT AS begins FROM timely),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM cut)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies
FROM numbered GROUP BY user_id, session

-- Per source file: rows, null / out-of-range / off-step ratings, null / zero ts, exact repeats.
WITH d AS (
  SELECT source_file, count(*) AS n_distinct
  FROM (SELECT DISTINCT user_id, movie_id, rating, ts, source_file FROM ratings) GROUP BY source_file
)
SELECT r.source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE rating IS NULL) AS n_null_rating,
       count(*) FILTER (WHERE rating < 0.5 OR rating > 5.0) AS n_out_of_range,
       count(*) FILTER (WHERE rating >= 0.5 AND rating <= 5.0 AND rating * 2 <> floor(rating * 2)) AS n_off_step,
       count(*) FILTER (WHERE ts IS NULL) AS n_null_ts,
       count(*) FILTER (WHERE ts = 0) AS n_zero_ts,
       count(*) - any_value(d.n_distinct) AS n_repeats
FROM ratings r JOIN d ON r.source_file = d.source_file
GROUP BY r.source_file

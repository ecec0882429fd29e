WITH c AS (SELECT user_id, movie_id, rating, ts FROM ratings WHERE rating IS NOT NULL AND ts <> 0),
w AS (
  SELECT *, sum(rating) OVER before AS prior_sum, count(*) OVER before AS prior_n
  FROM c WINDOW before AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT user_id, movie_id, rating, ts, CASE WHEN prior_n > 0 THEN prior_sum / prior_n END AS prior_avg, prior_n FROM w

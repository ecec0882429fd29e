WITH n AS (SELECT delivery_no, user_id, movie_id, rating, ts, count(*) AS c FROM rating_arrivals GROUP BY ALL),
compared AS (SELECT DISTINCT a.delivery_no FROM rating_arrivals a WHERE a.delivery_no - 1 IN (SELECT delivery_no FROM rating_arrivals)),
sides AS (
  SELECT delivery_no, user_id, movie_id, rating, ts, 0 AS before, c AS now FROM n
  UNION ALL SELECT delivery_no + 1, user_id, movie_id, rating, ts, c, 0 FROM n
),
t AS (SELECT delivery_no, user_id, movie_id, rating, ts, sum(before)::BIGINT AS a, sum(now)::BIGINT AS b FROM sides SEMI JOIN compared USING (delivery_no) GROUP BY ALL)
SELECT delivery_no, user_id, movie_id, rating, ts, least(a, b) AS n_both, a - least(a, b) AS n_only_before, b - least(a, b) AS n_only_now FROM t

WITH d AS (
  SELECT movie_id, (DATE '1970-01-01' + ((ts - ((ts % 86400) + 86400) % 86400) // 86400)::INTEGER) AS day, sum(rating) AS s, count(*) AS n
  FROM ratings WHERE rating IS NOT NULL AND ts <> 0 AND ts BETWEEN -62135596800 AND 253402300799 GROUP BY ALL
)
SELECT movie_id, day, sum(s) OVER w / sum(n) OVER w AS avg_30_days, sum(n) OVER w::BIGINT AS n_30_days
FROM d WINDOW w AS (PARTITION BY movie_id ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)

WITH c AS (SELECT user_id, movie_id, rating, ts FROM ratings WHERE rating IS NOT NULL AND ts <> 0),
w AS (
  SELECT movie_id, ts, count(*) OVER (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND 86399 FOLLOWING) AS c,
         count(*) OVER (PARTITION BY movie_id) AS n, max(ts) OVER () - min(ts) OVER () AS t
  FROM c
),
busy AS (SELECT DISTINCT movie_id, ts FROM w WHERE c >= 5 AND c::HUGEINT * t >= 3 * n::HUGEINT * 86400),
cut AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY movie_id ORDER BY ts) > 86400, true) AS begins FROM busy),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY movie_id ORDER BY ts) AS period FROM cut),
periods AS (SELECT movie_id, min(ts) AS period_start, max(ts) + 86400 AS period_end FROM numbered GROUP BY movie_id, period)
SELECT c.user_id, c.movie_id, c.rating, c.ts, p.period_start, p.period_end
FROM c JOIN periods p ON c.movie_id = p.movie_id AND c.ts >= p.period_start AND c.ts < p.period_end

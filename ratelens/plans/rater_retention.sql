-- Active users per cohort (month of the first rating) and months since.
WITH a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER)) AS DATE) AS m
  FROM ratings WHERE rating IS NOT NULL AND ts <> 0 AND ts BETWEEN -62135596800 AND 253402300799
), c AS (SELECT user_id, min(m) AS cohort_month FROM a GROUP BY user_id),
size AS (SELECT cohort_month, count(*) AS users FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_later,
       count(*) AS n_users, count(*) / any_value(users) AS share
FROM a JOIN c USING (user_id) JOIN size USING (cohort_month)
GROUP BY ALL

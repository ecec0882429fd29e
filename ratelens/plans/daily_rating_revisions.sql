-- Each day's count and mean over all deliveries up to the one named.
WITH r AS (
  SELECT delivery_no, CAST(DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER) AS DATE) AS day, rating
  FROM rating_arrivals WHERE rating IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799
), d AS (SELECT delivery_no, day, count(*) AS n_new FROM r GROUP BY ALL)
SELECT d.delivery_no, d.day, d.n_new, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM d JOIN r ON r.day = d.day AND r.delivery_no <= d.delivery_no
GROUP BY ALL

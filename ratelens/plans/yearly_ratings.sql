-- Mean and count per UTC calendar year of ts.
SELECT CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER)) AS INTEGER) AS year,
       avg(rating) AS avg_rating, count(rating) AS n_ratings
FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
GROUP BY 1

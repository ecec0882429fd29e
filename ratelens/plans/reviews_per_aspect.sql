-- Review rows with an id per aspect value as stored.
SELECT aspect, count(id) AS cnt FROM reviews GROUP BY aspect

-- Review rows with an id per category value as stored.
SELECT category, count(id) AS cnt FROM reviews GROUP BY category ORDER BY cnt DESC, category NULLS FIRST

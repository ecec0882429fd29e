-- Review rows with an id per (category, aspect, sentiment).
SELECT category, aspect, sentiment, count(id) AS cnt FROM reviews GROUP BY category, aspect, sentiment

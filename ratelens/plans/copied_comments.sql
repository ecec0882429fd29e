-- Non-empty comments found under two or more distinct ids.
SELECT comment, count(DISTINCT id) AS n_ids, count(*) AS n_rows
FROM reviews WHERE id IS NOT NULL AND comment IS NOT NULL AND comment <> ''
GROUP BY comment HAVING count(DISTINCT id) >= 2

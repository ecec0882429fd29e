-- One line per category value: category (empty when null), a tab and the count of rows with an id.
WITH s AS (SELECT category, count(id) AS cnt FROM reviews GROUP BY category)
SELECT row_number() OVER (ORDER BY cnt DESC, category NULLS FIRST) AS line_no,
       coalesce(category, '') || chr(9) || CAST(cnt AS VARCHAR) AS line
FROM s

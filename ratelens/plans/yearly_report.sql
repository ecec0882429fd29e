-- Heading, then one line per UTC year ascending, half-even means.
WITH s AS (
  SELECT CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER)) AS INTEGER) AS y,
         avg(rating) AS a, count(rating) AS n
  FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY 1
), lines AS (
  SELECT 0 AS sec, 0 AS k, '--- PHAN TICH DANH GIA THEO NAM ---' AS line
  UNION ALL
  SELECT 1, y, CAST(y AS VARCHAR) || chr(9) || 'Average_Rating: ' || printf('%.2f', a) || ', Count: ' || CAST(n AS VARCHAR) FROM s
)
SELECT row_number() OVER (ORDER BY sec, k) AS line_no, line FROM lines

-- Heading, then one line per occupation name in binary order, half-even means.
WITH s AS (
  SELECT coalesce(o.occupation, 'Occupation_' || coalesce(CAST(u.occupation_id AS VARCHAR), 'None')) AS occupation,
         avg(r.rating) AS a, count(r.rating) AS n
  FROM ratings r JOIN users u ON r.user_id = u.user_id LEFT JOIN occupations o ON u.occupation_id = o.occupation_id
  WHERE r.rating IS NOT NULL GROUP BY 1
), lines AS (
  SELECT 0 AS sec, NULL::VARCHAR AS k, '--- PHAN TICH DANH GIA THEO OCCUPATION ---' AS line
  UNION ALL
  SELECT 1, occupation, occupation || chr(9) || 'Average_Rating: ' || printf('%.2f', a) || ', Count: ' || CAST(n AS VARCHAR) FROM s
)
SELECT row_number() OVER (ORDER BY sec, k) AS line_no, line FROM lines

-- Aspect(s) with the most 'negative' rows having an id, ties kept, with a display line.
WITH c AS (SELECT aspect, count(id) AS cnt FROM reviews WHERE sentiment = 'negative' GROUP BY aspect)
SELECT aspect, cnt, 'Aspect: ' || aspect || ' | Number of negative comments: ' || CAST(cnt AS VARCHAR) AS line
FROM c WHERE cnt = (SELECT max(cnt) FROM c)

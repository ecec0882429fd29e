-- Words with more than 500 rows of the stopword-keeping token table (rows with an id).
WITH t AS (
  SELECT id, category, aspect, sentiment, w AS word FROM (SELECT id, category, aspect, sentiment, unnest(string_split_regex(lower(comment), '[ ",()*]+')) AS w FROM reviews WHERE comment IS NOT NULL) WHERE w <> '' AND regexp_matches(w, '\p{L}') AND NOT regexp_matches(w, '\p{N}')
)
SELECT t.word, count(*) AS cnt FROM t LEFT JOIN stopwords s ON t.word = s.sw
WHERE t.id IS NOT NULL
GROUP BY t.word HAVING count(*) > 500 ORDER BY cnt DESC, t.word

-- Words with more than 500 stopword-free token rows having an id.
WITH t AS (
  SELECT id, category, aspect, sentiment, w AS word FROM (SELECT id, category, aspect, sentiment, unnest(string_split_regex(lower(comment), '[ ",()*]+')) AS w FROM reviews WHERE comment IS NOT NULL) WHERE w <> '' AND regexp_matches(w, '\p{L}') AND NOT regexp_matches(w, '\p{N}')
)
SELECT word, count(*) AS cnt FROM t
WHERE id IS NOT NULL AND word NOT IN (SELECT sw FROM stopwords)
GROUP BY word HAVING count(*) > 500 ORDER BY cnt DESC, word

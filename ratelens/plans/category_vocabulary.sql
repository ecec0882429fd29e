-- Per category, stopword-free token rows with an id and their distinct words.
WITH t AS (
  SELECT id, category, aspect, sentiment, w AS word FROM (SELECT id, category, aspect, sentiment, unnest(string_split_regex(lower(comment), '[ ",()*]+')) AS w FROM reviews WHERE comment IS NOT NULL) WHERE w <> '' AND regexp_matches(w, '\p{L}') AND NOT regexp_matches(w, '\p{N}')
)
SELECT category, count(*) AS n_tokens, count(DISTINCT word) AS n_words FROM t
WHERE id IS NOT NULL AND word NOT IN (SELECT sw FROM stopwords)
GROUP BY category

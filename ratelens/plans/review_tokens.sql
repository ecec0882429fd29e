-- Token rows: lower-cased, split at space, double quote, comma, parentheses and '*',
-- kept with a letter and no number, stopword entries removed.
WITH t AS (
  SELECT id, category, aspect, sentiment, w AS word FROM (SELECT id, category, aspect, sentiment, unnest(string_split_regex(lower(comment), '[ ",()*]+')) AS w FROM reviews WHERE comment IS NOT NULL) WHERE w <> '' AND regexp_matches(w, '\p{L}') AND NOT regexp_matches(w, '\p{N}')
)
SELECT * FROM t WHERE word NOT IN (SELECT sw FROM stopwords)

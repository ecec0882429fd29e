-- At most five most frequent words per (aspect), ties by word; stopword-free tokens with an id.
WITH t AS (
  SELECT id, category, aspect, sentiment, w AS word FROM (SELECT id, category, aspect, sentiment, unnest(string_split_regex(lower(comment), '[ ",()*]+')) AS w FROM reviews WHERE comment IS NOT NULL) WHERE w <> '' AND regexp_matches(w, '\p{L}') AND NOT regexp_matches(w, '\p{N}')
), f AS (
  SELECT aspect, word, count(*) AS freq FROM t
  WHERE id IS NOT NULL AND word NOT IN (SELECT sw FROM stopwords) 
  GROUP BY aspect, word
)
SELECT aspect, word, freq FROM (
  SELECT *, row_number() OVER (PARTITION BY aspect ORDER BY freq DESC, word) AS rk FROM f
) WHERE rk <= 5

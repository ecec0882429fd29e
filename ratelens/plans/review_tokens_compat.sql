-- Token rows with stopwords kept: a token equal to k list entries appears k times.
WITH t AS (
  SELECT id, category, aspect, sentiment, w AS word FROM (SELECT id, category, aspect, sentiment, unnest(string_split_regex(lower(comment), '[ ",()*]+')) AS w FROM reviews WHERE comment IS NOT NULL) WHERE w <> '' AND regexp_matches(w, '\p{L}') AND NOT regexp_matches(w, '\p{N}')
)
SELECT t.id, t.category, t.aspect, t.sentiment, t.word FROM t LEFT JOIN stopwords s ON t.word = s.sw

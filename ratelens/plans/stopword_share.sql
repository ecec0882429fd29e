-- Per category, kept tokens with an id, those equal to a stopword entry, and the share.
WITH t AS (
  SELECT id, category, aspect, sentiment, w AS word FROM (SELECT id, category, aspect, sentiment, unnest(string_split_regex(lower(comment), '[ ",()*]+')) AS w FROM reviews WHERE comment IS NOT NULL) WHERE w <> '' AND regexp_matches(w, '\p{L}') AND NOT regexp_matches(w, '\p{N}')
)
SELECT category, count(*) AS n_tokens,
       count(*) FILTER (WHERE word IN (SELECT sw FROM stopwords)) AS n_stopwords,
       count(*) FILTER (WHERE word IN (SELECT sw FROM stopwords)) / count(*) AS share
FROM t WHERE id IS NOT NULL GROUP BY category

-- Words between white space, with a letter and no number, stopword entries removed.
SELECT * FROM (
  SELECT id, category, aspect, sentiment, unnest(string_split_regex(lower(comment), '[ \t\n\v\f\r]+')) AS word FROM reviews
) WHERE word <> '' AND regexp_matches(word, '\p{L}') AND NOT regexp_matches(word, '\p{N}')
  AND word NOT IN (SELECT sw FROM stopwords)

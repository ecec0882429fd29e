-- At most five most frequent pairs of words per category that only spaces separate.
WITH s AS (
  SELECT category, unnest(string_split_regex(lower(comment), '[",()*]')) AS stretch FROM reviews WHERE id IS NOT NULL
), w AS (SELECT category, list_filter(string_split(stretch, ' '), lambda x: x <> '') AS ws FROM s),
p AS (SELECT category, unnest(list_zip(ws[:-2], ws[2:])) AS pair FROM w WHERE len(ws) > 1),
f AS (
  SELECT category, pair[1] || ' ' || pair[2] AS phrase, count(*) AS freq FROM p
  WHERE regexp_matches(pair[1], '\p{L}') AND NOT regexp_matches(pair[1], '\p{N}')
    AND regexp_matches(pair[2], '\p{L}') AND NOT regexp_matches(pair[2], '\p{N}')
    AND pair[1] NOT IN (SELECT sw FROM stopwords) AND pair[2] NOT IN (SELECT sw FROM stopwords)
  GROUP BY ALL
)
SELECT category, phrase, freq FROM f WHERE phrase NOT IN (SELECT sw FROM stopwords)
QUALIFY row_number() OVER (PARTITION BY category ORDER BY freq DESC, phrase) <= 5

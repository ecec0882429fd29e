-- Stopword lines exactly as written, without a leading byte-order mark or one trailing CR.
WITH l AS (
  SELECT path, line_no, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS sw
  FROM landed_lines WHERE path LIKE '%stopwords.txt'
)
SELECT path, line_no, sw FROM l WHERE sw <> ''

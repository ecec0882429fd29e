-- Review rows per label problem; all eleven problems present.
WITH c AS (
  SELECT count(*) FILTER (WHERE id IS NULL) AS null_id,
         count(*) FILTER (WHERE comment IS NULL) AS null_comment,
         count(*) FILTER (WHERE comment = '') AS empty_comment,
         count(*) FILTER (WHERE category IS NULL) AS null_category,
         count(*) FILTER (WHERE category IS NOT NULL AND category NOT IN
           ('GENERAL', 'COMFORT', 'CLEANLINESS', 'QUALITY', 'DESIGN&FEATURES', 'PRICES', 'MISCELLANEOUS', 'STYLE&OPTIONS')) AS odd_category,
         count(*) FILTER (WHERE aspect IS NULL) AS null_aspect,
         count(*) FILTER (WHERE aspect IS NOT NULL AND aspect NOT IN
           ('HOTEL', 'ROOMS', 'SERVICE', 'LOCATION', 'FACILITIES', 'FOOD&DRINKS', 'ROOM_AMENITIES')) AS odd_aspect,
         count(*) FILTER (WHERE sentiment IS NULL) AS null_sentiment,
         count(*) FILTER (WHERE sentiment IS NOT NULL AND sentiment NOT IN ('positive', 'negative', 'neutral')) AS odd_sentiment,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, comment, category, aspect, sentiment FROM reviews)) AS "repeat",
         count(*) AS all_rows
  FROM reviews
)
UNPIVOT c ON COLUMNS(*) INTO NAME problem VALUE n_rows

-- The rating with the latest time per user and movie; ties go to the later delivery, then the higher arrival id.
SELECT user_id, movie_id, rating, ts FROM rating_arrivals WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, delivery_no DESC, arrival_id DESC) = 1

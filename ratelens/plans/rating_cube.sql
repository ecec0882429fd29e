SELECT grouping(gender) = 0 AS by_gender, grouping(age_band) = 0 AS by_age_band, grouping(occupation) = 0 AS by_occupation,
       gender, age_band, occupation, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM (
  SELECT r.rating, u.gender,
         CASE WHEN u.age <= 18 THEN '0-18' WHEN u.age <= 35 THEN '18-35' WHEN u.age <= 50 THEN '35-50' WHEN u.age > 50 THEN '50+' END AS age_band,
         coalesce(o.occupation, 'Occupation_' || u.occupation_id, 'Occupation_None') AS occupation
  FROM ratings r JOIN users u USING (user_id) LEFT JOIN occupations o USING (occupation_id)
  WHERE r.rating IS NOT NULL
)
GROUP BY CUBE (gender, age_band, occupation)

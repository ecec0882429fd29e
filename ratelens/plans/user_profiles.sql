-- Users with age band (negative ages in 0-18) and occupation name (Occupation_<id> when unlisted).
SELECT u.user_id, u.gender,
       CASE WHEN u.age <= 18 THEN '0-18' WHEN u.age <= 35 THEN '18-35'
            WHEN u.age <= 50 THEN '35-50' WHEN u.age > 50 THEN '50+' END AS age_band,
       coalesce(o.occupation, 'Occupation_' || CAST(u.occupation_id AS VARCHAR)) AS occupation
FROM users u LEFT JOIN occupations o ON u.occupation_id = o.occupation_id

-- Occupation ids held by users but not listed (null its own row).
SELECT u.occupation_id, count(*) AS n_users
FROM users u
WHERE u.occupation_id IS NULL OR u.occupation_id NOT IN (SELECT occupation_id FROM occupations)
GROUP BY u.occupation_id

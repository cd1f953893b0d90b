-- Distinct birth years per user with Korean age.
SELECT user_id, birthyear, $year - CAST(birthyear AS BIGINT) + 1 AS kr_age
FROM (SELECT DISTINCT user_id, string_value AS birthyear FROM user_profiles WHERE key = 'birthyear')

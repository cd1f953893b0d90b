-- Feed-report age groups of every distinct (user, birth year) aged 10 or more.
SELECT user_id, birthyear, kr_age,
       CASE WHEN kr_age <= 19 THEN '10~19' WHEN kr_age <= 21 THEN '20~21' WHEN kr_age <= 23 THEN '22~23'
            WHEN kr_age <= 26 THEN '24~26' WHEN kr_age <= 29 THEN '27~29' ELSE '30+' END AS age_group
FROM (SELECT user_id, birthyear, $year - CAST(birthyear AS BIGINT) + 1 AS kr_age
      FROM (SELECT DISTINCT user_id, string_value AS birthyear FROM user_profiles WHERE key = 'birthyear'))
WHERE kr_age >= 10

-- Weekly growth accounting per age group, stated with EXISTS tests instead of a self-join.
WITH act AS (
    SELECT DISTINCT user_id,
           CAST(date_trunc('week', CAST(make_timestamp(timestamp_micros + 32400000000) AS DATE)) AS DATE) AS week
    FROM user_events
    WHERE shard BETWEEN '$start' AND '$end' AND event_name IN ($activity) AND user_id IS NOT NULL
),
firsts AS (SELECT user_id, min(week) AS first_week FROM act GROUP BY user_id),
ages AS (
    SELECT user_id, $year - CAST(string_value AS BIGINT) + 1 AS kr_age
    FROM (SELECT DISTINCT user_id, string_value FROM user_profiles WHERE key = 'birthyear')
),
grp AS (
    SELECT DISTINCT user_id,
           CASE WHEN kr_age <= 19 THEN '10~19' WHEN kr_age <= 21 THEN '20~21' WHEN kr_age <= 23 THEN '22~23'
                WHEN kr_age <= 26 THEN '24~26' WHEN kr_age <= 40 THEN '27~40' WHEN kr_age <= 60 THEN '41~60'
                ELSE '기타' END AS age_group
    FROM ages WHERE kr_age >= 10
),
live AS (
    SELECT g.age_group, a.week, a.user_id, f.first_week,
           EXISTS (SELECT 1 FROM act b WHERE b.user_id = a.user_id AND b.week = a.week - 7) AS was_active
    FROM act a JOIN firsts f ON f.user_id = a.user_id JOIN grp g ON g.user_id = a.user_id
),
gone AS (
    SELECT DISTINCT a.user_id, a.week + 7 AS week
    FROM act a
    WHERE a.user_id IN (SELECT user_id FROM grp)
      AND NOT EXISTS (SELECT 1 FROM act b WHERE b.user_id = a.user_id AND b.week = a.week + 7)
),
counts AS (
    SELECT age_group, week,
           count(DISTINCT user_id) AS wau,
           count(DISTINCT CASE WHEN was_active THEN user_id END) AS retained,
           count(DISTINCT CASE WHEN week = first_week THEN user_id END) AS new_user,
           count(DISTINCT CASE WHEN week <> first_week AND NOT was_active THEN user_id END) AS resurrected,
           0 AS dormant
    FROM live GROUP BY age_group, week
    UNION ALL
    SELECT NULL, week, 0, 0, 0, 0, count(DISTINCT user_id) FROM gone GROUP BY week
)
SELECT age_group, CAST(week AS DATE) AS week,
       CAST(sum(wau) AS BIGINT) AS wau, CAST(sum(retained) AS BIGINT) AS retained,
       CAST(sum(new_user) AS BIGINT) AS new_user, CAST(sum(resurrected) AS BIGINT) AS resurrected,
       CAST(sum(dormant) AS BIGINT) AS dormant
FROM counts GROUP BY age_group, week
ORDER BY age_group NULLS FIRST, week NULLS FIRST

-- Growth accounting per age group with dormant users in their own groups, up to the week of the end date.
WITH act AS (
    SELECT DISTINCT user_id,
           CAST(date_trunc('week', CAST(make_timestamp(timestamp_micros + 32400000000) AS DATE)) AS DATE) AS week
    FROM user_events
    WHERE shard BETWEEN '$start' AND '$end' AND event_name IN ($activity)
      AND user_id IS NOT NULL AND timestamp_micros IS NOT NULL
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
weeks AS (
    SELECT week FROM act UNION SELECT week + 7 FROM act
),
grid AS (
    SELECT g.age_group, g.user_id, w.week,
           EXISTS (SELECT 1 FROM act a WHERE a.user_id = g.user_id AND a.week = w.week) AS now_active,
           EXISTS (SELECT 1 FROM act a WHERE a.user_id = g.user_id AND a.week = w.week - 7) AS was_active
    FROM grp g CROSS JOIN weeks w
)
SELECT age_group, week, wau, retained, new_user, resurrected, dormant FROM (
    SELECT x.age_group, CAST(x.week AS DATE) AS week,
           CAST(count(*) FILTER (WHERE now_active) AS BIGINT) AS wau,
           CAST(count(*) FILTER (WHERE now_active AND was_active) AS BIGINT) AS retained,
           CAST(count(*) FILTER (WHERE now_active AND x.week = f.first_week) AS BIGINT) AS new_user,
           CAST(count(*) FILTER (WHERE now_active AND x.week <> f.first_week AND NOT was_active) AS BIGINT) AS resurrected,
           CAST(count(*) FILTER (WHERE was_active AND NOT now_active) AS BIGINT) AS dormant
    FROM grid x JOIN firsts f ON f.user_id = x.user_id
    GROUP BY x.age_group, x.week
)
WHERE week <= CAST(date_trunc('week', DATE '$end_date') AS DATE)
  AND (wau > 0 OR retained > 0 OR new_user > 0 OR resurrected > 0 OR dormant > 0)
ORDER BY age_group NULLS FIRST, week NULLS FIRST

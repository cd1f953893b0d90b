-- Average daily over weekly active users per age group and Seoul week.
WITH a AS (
    SELECT DISTINCT user_id, CAST(make_timestamp(timestamp_micros + 32400000000) AS DATE) AS day FROM user_events
    WHERE shard BETWEEN '$start' AND '$end' AND event_name IN ($activity)
      AND user_id IS NOT NULL AND timestamp_micros IS NOT NULL
),
grp AS (
    SELECT DISTINCT user_id,
           CASE WHEN kr_age <= 19 THEN '10~19' WHEN kr_age <= 21 THEN '20~21' WHEN kr_age <= 23 THEN '22~23'
                WHEN kr_age <= 26 THEN '24~26' WHEN kr_age <= 40 THEN '27~40' WHEN kr_age <= 60 THEN '41~60'
                ELSE '기타' END AS age_group
    FROM (SELECT user_id, $year - CAST(string_value AS BIGINT) + 1 AS kr_age
          FROM (SELECT DISTINCT user_id, string_value FROM user_profiles WHERE key = 'birthyear'))
    WHERE kr_age >= 10
),
daily AS (
    SELECT g.age_group, CAST(date_trunc('week', a.day) AS DATE) AS week, a.day, count(DISTINCT a.user_id) AS dau
    FROM a JOIN grp g ON g.user_id = a.user_id GROUP BY 1, 2, 3
),
weekly AS (
    SELECT g.age_group, CAST(date_trunc('week', a.day) AS DATE) AS week, count(DISTINCT a.user_id) AS wau
    FROM a JOIN grp g ON g.user_id = a.user_id GROUP BY 1, 2
)
SELECT w.age_group, w.week, w.wau, sum(d.dau) / 7.0 AS avg_dau, sum(d.dau) / 7.0 / w.wau AS stickiness
FROM weekly w JOIN daily d ON d.age_group = w.age_group AND d.week = w.week
GROUP BY 1, 2, 3

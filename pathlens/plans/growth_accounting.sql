-- Weekly growth accounting over all identified users, from a user-by-week grid.
WITH act AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(make_timestamp(timestamp_micros + 32400000000) AS DATE)) AS DATE) AS week
    FROM user_events
    WHERE shard BETWEEN '$start' AND '$end' AND event_name IN ($activity)
      AND user_id IS NOT NULL AND timestamp_micros IS NOT NULL
),
firsts AS (SELECT user_id, min(week) AS first_week FROM act GROUP BY user_id),
weeks AS (SELECT week FROM act UNION SELECT week + 7 FROM act),
grid AS (
    SELECT u.user_id, w.week, f.first_week,
           EXISTS (SELECT 1 FROM act a WHERE a.user_id = u.user_id AND a.week = w.week) AS now_active,
           EXISTS (SELECT 1 FROM act a WHERE a.user_id = u.user_id AND a.week = w.week - 7) AS was_active
    FROM firsts u JOIN firsts f ON f.user_id = u.user_id CROSS JOIN weeks w
)
SELECT * FROM (
    SELECT CAST(week AS DATE) AS week,
           CAST(count(*) FILTER (WHERE now_active) AS BIGINT) AS wau,
           CAST(count(*) FILTER (WHERE now_active AND was_active) AS BIGINT) AS retained,
           CAST(count(*) FILTER (WHERE now_active AND week = first_week) AS BIGINT) AS new_user,
           CAST(count(*) FILTER (WHERE now_active AND week <> first_week AND NOT was_active) AS BIGINT) AS resurrected,
           CAST(count(*) FILTER (WHERE was_active AND NOT now_active) AS BIGINT) AS dormant
    FROM grid GROUP BY week)
WHERE wau > 0 OR dormant > 0
ORDER BY week

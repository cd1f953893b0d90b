-- Each user-week active now or the week before.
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
SELECT user_id, CAST(week AS DATE) AS week, now_active AS active_now, was_active AS active_before,
       CAST(first_week AS DATE) AS first_week
FROM grid WHERE now_active OR was_active

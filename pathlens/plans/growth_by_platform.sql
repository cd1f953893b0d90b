-- Weekly growth accounting per platform; each (user, platform) pair is one unit.
WITH act AS (
    SELECT DISTINCT b.user_dim.user_id AS user_id, b.user_dim.platform AS platform,
           CAST(date_trunc('week', CAST(make_timestamp(e.timestamp_micros + 32400000000) AS DATE)) AS DATE) AS week
    FROM app_events b, unnest(b.event_dim) AS t(e)
    WHERE b.shard BETWEEN '$start' AND '$end' AND e.name IN ($activity)
      AND b.user_dim.user_id IS NOT NULL AND e.timestamp_micros IS NOT NULL
),
units AS (SELECT user_id, platform, min(week) AS first_week FROM act GROUP BY 1, 2),
weeks AS (SELECT week FROM act UNION SELECT week + 7 FROM act),
grid AS (
    SELECT u.user_id, u.platform, u.first_week, w.week,
           EXISTS (SELECT 1 FROM act a WHERE a.user_id = u.user_id AND a.platform IS NOT DISTINCT FROM u.platform
                   AND a.week = w.week) AS now_active,
           EXISTS (SELECT 1 FROM act a WHERE a.user_id = u.user_id AND a.platform IS NOT DISTINCT FROM u.platform
                   AND a.week = w.week - 7) AS was_active
    FROM units u CROSS JOIN weeks w
)
SELECT * FROM (
    SELECT platform, CAST(week AS DATE) AS week,
           count(*) FILTER (WHERE now_active) AS wau,
           count(*) FILTER (WHERE now_active AND was_active) AS retained,
           count(*) FILTER (WHERE now_active AND week = first_week) AS new_user,
           count(*) FILTER (WHERE now_active AND week <> first_week AND NOT was_active) AS resurrected,
           count(*) FILTER (WHERE was_active AND NOT now_active) AS dormant
    FROM grid GROUP BY 1, 2)
WHERE wau > 0 OR dormant > 0

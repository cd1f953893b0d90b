-- Per Seoul week and action, users whose listed flat event is directly followed by the action.
WITH s AS (
    SELECT user_id, CAST(date_trunc('week', CAST(make_timestamp(timestamp_micros + 32400000000) AS DATE)) AS DATE) AS event_week,
           lead(event_name) OVER (PARTITION BY user_id ORDER BY timestamp_micros, event_name) AS nxt
    FROM user_events
    WHERE shard BETWEEN '$start' AND '$end' AND event_name IN ($navigation)
      AND user_id IS NOT NULL AND timestamp_micros IS NOT NULL
),
acts AS (SELECT DISTINCT unnest([$navigation]) AS action)
SELECT event_week, action, users, followers, followers / users AS rate FROM (
    SELECT s.event_week, a.action, count(DISTINCT s.user_id) AS users,
           count(DISTINCT s.user_id) FILTER (WHERE s.nxt = a.action) AS followers
    FROM s CROSS JOIN acts a GROUP BY 1, 2)

-- Identified users and events per Seoul day and platform.
SELECT CAST(make_timestamp(e.timestamp_micros + 32400000000) AS DATE) AS day, b.user_dim.platform AS platform,
       count(DISTINCT b.user_dim.user_id) AS users, count(*) AS events,
       count(DISTINCT (b.user_dim.user_id, e.name, e.timestamp_micros)) AS events_distinct
FROM app_events b, unnest(b.event_dim) AS t(e)
WHERE b.user_dim.user_id IS NOT NULL AND e.timestamp_micros IS NOT NULL
GROUP BY 1, 2

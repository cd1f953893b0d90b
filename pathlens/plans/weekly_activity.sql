-- Visits per Seoul week and user.
SELECT CAST(date_trunc('week', CAST(make_timestamp(timestamp_micros + 32400000000) AS DATE)) AS DATE) AS week, user_id, count(timestamp_micros) AS visited_count
FROM user_events
WHERE shard BETWEEN '$start' AND '$end' AND event_name IN ($activity)
GROUP BY 1, 2

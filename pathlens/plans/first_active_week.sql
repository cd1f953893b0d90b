-- Each user's earliest active Seoul week in the range.
SELECT user_id, min(CAST(date_trunc('week', CAST(make_timestamp(timestamp_micros + 32400000000) AS DATE)) AS DATE)) AS first_week
FROM user_events
WHERE shard BETWEEN '$start' AND '$end' AND event_name IN ($activity)
GROUP BY 1

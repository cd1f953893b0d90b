-- Each listed flat event with the user's next listed event (Seoul clocks).
SELECT user_id, event_name, make_timestamp(timestamp_micros + 32400000000) AS event_time,
       lead(event_name) OVER w AS next_event_name,
       make_timestamp(lead(timestamp_micros) OVER w + 32400000000) AS next_event_time
FROM user_events
WHERE shard BETWEEN '$start' AND '$end' AND event_name IN ($navigation)
WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_micros ASC NULLS FIRST, event_name ASC NULLS FIRST)

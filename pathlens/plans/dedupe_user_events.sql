-- Distinct flat events with their earliest shard and number of copies.
SELECT user_id, event_name, timestamp_micros, min(shard) AS shard, count(*) AS copies
FROM user_events GROUP BY 1, 2, 3

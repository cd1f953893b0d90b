-- The stored flat-event table: delivered rows with a time and a canonical name.
SELECT user_id, event_name, timestamp_micros, shard FROM user_events
WHERE timestamp_micros IS NOT NULL AND event_name = lower(regexp_replace(event_name, '^\s+|\s+$$', '', 'g'))

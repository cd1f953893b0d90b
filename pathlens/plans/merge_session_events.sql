-- Distinct labelled session events over all shards with the first shard each was seen in.
SELECT b.user_dim.user_id AS user_id, p.value.int_value AS session, e.name AS event_name,
       make_timestamp(e.timestamp_micros) AS event_time, min(b.shard) AS first_shard
FROM app_events b, unnest(b.event_dim) AS t(e), unnest(e.params) AS u(p)
WHERE p.key = 'ga_session_id'
GROUP BY 1, 2, 3, 4

-- One row per event of every bundle.
SELECT b.user_dim.user_id AS user_id, b.user_dim.platform AS platform, e.name AS name,
       e.timestamp_micros AS timestamp_micros, e.params AS params, b.shard AS shard
FROM app_events b, unnest(b.event_dim) AS t(e)

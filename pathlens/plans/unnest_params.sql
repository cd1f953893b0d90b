-- One row per parameter of every event of every bundle.
SELECT b.user_dim.user_id AS user_id, b.user_dim.platform AS platform, e.name AS name,
       e.timestamp_micros AS timestamp_micros, b.shard AS shard, p.key AS key,
       p.value.string_value AS string_value, p.value.int_value AS int_value, p.value.double_value AS double_value
FROM app_events b, unnest(b.event_dim) AS t(e), unnest(e.params) AS u(p)

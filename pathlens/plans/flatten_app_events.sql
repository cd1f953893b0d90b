-- One row per delivered event with its first session id, parameter count and bundle position.
SELECT b.user_dim.user_id AS user_id, b.user_dim.platform AS platform, b.event_dim[i].name AS event_name,
       b.event_dim[i].timestamp_micros AS timestamp_micros, make_timestamp(b.event_dim[i].timestamp_micros) AS event_time,
       list_filter(b.event_dim[i].params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id,
       CAST(coalesce(len(b.event_dim[i].params), 0) AS INTEGER) AS n_params, CAST(i AS INTEGER) AS bundle_pos, b.shard
FROM app_events b, range(1, coalesce(len(b.event_dim), 0) + 1) AS r(i)

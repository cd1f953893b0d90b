-- UTC and Seoul clocks, Seoul week and delivery lag of every flat event.
SELECT user_id, event_name, timestamp_micros, shard, make_timestamp(timestamp_micros) AS utc_time,
       make_timestamp(timestamp_micros + 32400000000) AS seoul_time,
       CAST(make_timestamp(timestamp_micros + 32400000000) AS DATE) AS seoul_date,
       CAST(date_trunc('week', CAST(make_timestamp(timestamp_micros + 32400000000) AS DATE)) AS DATE) AS week_start,
       strftime(make_timestamp(timestamp_micros + 32400000000), '%Y%m%d') AS day_label,
       CAST(CAST(strptime(shard, '%Y%m%d') AS DATE) - CAST(make_timestamp(timestamp_micros + 32400000000) AS DATE) AS INTEGER) AS lag_days
FROM user_events

-- Events per source, shard and delay between the Seoul event day and the shard day.
SELECT source, shard, lag_days, count(*) AS events FROM (
    SELECT 'app_events' AS source, b.shard,
           CAST(strptime(b.shard, '%Y%m%d') AS DATE) - CAST(make_timestamp(e.timestamp_micros + 32400000000) AS DATE) AS lag_days
    FROM app_events b, unnest(b.event_dim) AS t(e)
    UNION ALL
    SELECT 'user_events', shard,
           CAST(strptime(shard, '%Y%m%d') AS DATE) - CAST(make_timestamp(timestamp_micros + 32400000000) AS DATE)
    FROM user_events)
GROUP BY 1, 2, 3

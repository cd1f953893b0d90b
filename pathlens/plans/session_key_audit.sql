-- Per shard, events lacking a usable session key.
WITH ev AS (
    SELECT b.shard, e.params,
           list_filter(e.params, lambda p: p.key = 'ga_session_id') AS keyed
    FROM app_events b, unnest(b.event_dim) AS t(e)
)
SELECT shard, count(*) AS events,
       count(*) FILTER (WHERE coalesce(len(params), 0) = 0) AS no_params,
       count(*) FILTER (WHERE coalesce(len(keyed), 0) = 0) AS no_session_key,
       count(*) FILTER (WHERE len(keyed) > 0 AND len(list_filter(keyed, lambda p: p.value.int_value IS NOT NULL)) = 0) AS null_session,
       count(*) FILTER (WHERE len(list_distinct(list_filter(list_transform(keyed, lambda p: p.value.int_value), lambda v: v IS NOT NULL))) >= 2) AS multi_session
FROM ev GROUP BY shard

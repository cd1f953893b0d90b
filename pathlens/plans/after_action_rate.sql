-- Weekly share of iOS users whose listed event (one row per parameter) is directly followed by entry 1 / entry 2.
WITH listed AS (
    SELECT b.user_dim.user_id AS user_id, e.name AS name, e.timestamp_micros AS us
    FROM app_events b, unnest(b.event_dim) AS t(e), unnest(e.params) AS u(p)
    WHERE b.shard BETWEEN '$lo' AND '$end' AND b.user_dim.platform = 'ios'
      AND e.name IN (SELECT unnest(string_split('$names', ',')))
),
seq AS (
    SELECT user_id, us, name,
           lead(name) OVER (PARTITION BY user_id ORDER BY us ASC NULLS FIRST, name ASC NULLS FIRST) AS next_name
    FROM listed
)
SELECT CAST(date_trunc('week', CAST(make_timestamp(us + 32400000000) AS DATE)) AS TIMESTAMP) AS event_week,
       count(DISTINCT user_id) FILTER (WHERE us IS NOT NULL AND next_name = split_part('$names', ',', 2))
           / count(DISTINCT user_id) AS action1_after_link,
       count(DISTINCT user_id) FILTER (WHERE us IS NOT NULL AND next_name = split_part('$names', ',', 3))
           / count(DISTINCT user_id) AS action2_after_link
FROM seq
WHERE user_id IS NOT NULL
GROUP BY 1
ORDER BY 1 NULLS FIRST

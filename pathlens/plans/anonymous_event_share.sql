-- Per shard, bundles and events from users not logged in.
SELECT shard, count(*) AS bundles, count(*) FILTER (WHERE user_dim.user_id IS NULL) AS anonymous_bundles,
       CAST(sum(coalesce(len(event_dim), 0)) AS BIGINT) AS events,
       CAST(sum(CASE WHEN user_dim.user_id IS NULL THEN coalesce(len(event_dim), 0) ELSE 0 END) AS BIGINT) AS anonymous_events,
       CASE WHEN sum(coalesce(len(event_dim), 0)) > 0
            THEN sum(CASE WHEN user_dim.user_id IS NULL THEN coalesce(len(event_dim), 0) ELSE 0 END)
                 / sum(coalesce(len(event_dim), 0)) END AS anonymous_share
FROM app_events GROUP BY shard

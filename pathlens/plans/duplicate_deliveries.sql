-- Per source and shard, delivered rows, distinct rows and repeats.
SELECT source, shard, rows, distinct_rows, rows - distinct_rows AS repeats FROM (
    SELECT 'app_events' AS source, shard, count(*) AS rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM app_events x WHERE x.shard IS NOT DISTINCT FROM a.shard)) AS distinct_rows
    FROM app_events a GROUP BY shard
    UNION ALL
    SELECT 'user_events', shard, count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM user_events x WHERE x.shard IS NOT DISTINCT FROM a.shard))
    FROM user_events a GROUP BY shard
    UNION ALL
    SELECT 'new_users', shard, count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM new_users x WHERE x.shard IS NOT DISTINCT FROM a.shard))
    FROM new_users a GROUP BY shard)

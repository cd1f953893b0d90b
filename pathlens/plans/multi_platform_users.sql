-- Users whose bundles report two or more distinct platform texts.
SELECT user_id, platforms, bundles FROM (
    SELECT user_dim.user_id AS user_id, list_sort(list_distinct(list(user_dim.platform))) AS platforms,
           count(*) AS bundles
    FROM app_events WHERE user_dim.user_id IS NOT NULL GROUP BY 1)
WHERE len(platforms) >= 2

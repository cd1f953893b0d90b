-- Users recorded with two or more distinct birth years.
SELECT user_id, years, first_shard, last_shard FROM (
    SELECT user_id, list_sort(list_distinct(list(string_value))) AS years, min(shard) AS first_shard,
           max(shard) AS last_shard
    FROM user_profiles WHERE key = 'birthyear' AND string_value IS NOT NULL GROUP BY user_id)
WHERE len(years) >= 2

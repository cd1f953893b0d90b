-- Newest non-NULL value of every user attribute: greatest shard, then greatest text.
SELECT user_id, key, string_value, shard FROM (
    SELECT user_id, key, string_value, shard,
           row_number() OVER (PARTITION BY user_id, key ORDER BY shard DESC, string_value DESC) AS pick
    FROM user_profiles WHERE string_value IS NOT NULL)
WHERE pick = 1

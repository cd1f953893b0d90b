-- The stored profile table after loading every shard: the delivered rows unchanged.
SELECT user_id, key, string_value, shard FROM user_profiles

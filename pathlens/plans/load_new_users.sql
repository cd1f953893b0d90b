-- The stored signup table after loading every shard: the delivered rows unchanged.
SELECT id, created_at, shard FROM new_users

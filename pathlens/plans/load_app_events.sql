-- The stored bundle table after loading every shard: the delivered rows unchanged.
SELECT user_dim, event_dim, shard FROM app_events

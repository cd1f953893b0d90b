-- One row per signup id: earliest signup and number of records.
SELECT id, CAST(id AS VARCHAR) AS user_id, min(created_at) AS created_at,
       make_timestamp(epoch_us(min(created_at)) + 32400000000) AS signup_local,
       CAST(make_timestamp(epoch_us(min(created_at)) + 32400000000) AS DATE) AS signup_date, count(*) AS records
FROM new_users GROUP BY id

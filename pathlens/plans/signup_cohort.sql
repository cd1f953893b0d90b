-- Signups whose Seoul signup clock lies in the range, as delivered.
SELECT CAST(id AS VARCHAR) AS id, make_timestamp(epoch_us(created_at) + 32400000000) AS reference_date
FROM new_users
WHERE shard BETWEEN '$start' AND '$end' AND epoch_us(created_at) + 32400000000 BETWEEN $start_us AND $end_us

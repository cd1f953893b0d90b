-- Engagement session events of the last 28 days by users outside that period's signups.
WITH cohort AS (
    SELECT CAST(id AS VARCHAR) AS id FROM new_users
    WHERE shard BETWEEN '$lo' AND '$end'
      AND epoch_us(created_at) + 32400000000 BETWEEN $lo_us AND $end_us
)
SELECT DISTINCT b.user_dim.user_id AS user_id, p.value.int_value AS session, e.name AS event_name,
       make_timestamp(e.timestamp_micros) AS event_time
FROM app_events b, unnest(b.event_dim) AS t(e), unnest(e.params) AS u(p)
WHERE b.shard BETWEEN '$lo' AND '$end' AND e.name IN ($engagement) AND p.key = 'ga_session_id'
  AND e.timestamp_micros + 32400000000 BETWEEN $lo_us AND $end_us
  AND b.user_dim.user_id NOT IN (SELECT id FROM cohort)

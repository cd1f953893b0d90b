-- Signups of the range with a return event 168 to 335 hour boundaries after signup (Seoul clocks).
WITH cohort AS (
    SELECT CAST(id AS VARCHAR) AS id, make_timestamp(epoch_us(created_at) + 32400000000) AS reference_date
    FROM new_users
    WHERE shard BETWEEN '$start' AND '$end' AND epoch_us(created_at) + 32400000000 BETWEEN $start_us AND $end_us
)
SELECT DISTINCT c.id AS user_id, c.reference_date FROM cohort c
WHERE EXISTS (
    SELECT 1 FROM user_events x
    WHERE x.shard BETWEEN '$start' AND '$end_plus14' AND x.event_name = 'see_style_feed' AND x.user_id = c.id
      AND (CAST(make_timestamp(x.timestamp_micros + 32400000000) AS DATE) - CAST(c.reference_date AS DATE)) * 24 + hour(make_timestamp(x.timestamp_micros + 32400000000)) - hour(c.reference_date) BETWEEN 168 AND 335)

-- Session events of signups 0 to 168 hour boundaries after signup (UTC event clock, Seoul signup clock).
WITH cohort AS (
    SELECT CAST(id AS VARCHAR) AS id, make_timestamp(epoch_us(created_at) + 32400000000) AS reference_date
    FROM new_users
    WHERE shard BETWEEN '$start' AND '$end' AND epoch_us(created_at) + 32400000000 BETWEEN $start_us AND $end_us
),
ev AS (
    SELECT DISTINCT b.user_dim.user_id AS user_id, p.value.int_value AS session, e.name AS event_name,
           e.timestamp_micros AS us
    FROM app_events b, unnest(b.event_dim) AS t(e), unnest(e.params) AS u(p)
    WHERE p.key = 'ga_session_id' AND e.name IN ($engagement) AND b.shard BETWEEN '$start' AND '$end_plus7'
)
SELECT ev.user_id, ev.session, ev.event_name, make_timestamp(ev.us) AS event_time, c.reference_date
FROM ev JOIN cohort c ON c.id = ev.user_id
WHERE (CAST(make_timestamp(ev.us) AS DATE) - CAST(c.reference_date AS DATE)) * 24 + hour(make_timestamp(ev.us)) - hour(c.reference_date) BETWEEN 0 AND 168

-- Hours on Seoul clocks from signup to each flat event of signed-up users.
WITH s AS (
    SELECT CAST(id AS VARCHAR) AS user_id, make_timestamp(epoch_us(min(created_at)) + 32400000000) AS signup_local
    FROM new_users GROUP BY id
)
SELECT e.user_id, e.event_name, e.timestamp_micros, s.signup_local,
       make_timestamp(e.timestamp_micros + 32400000000) AS event_local,
       CAST((CAST(make_timestamp(e.timestamp_micros + 32400000000) AS DATE) - CAST(s.signup_local AS DATE)) * 24 + hour(make_timestamp(e.timestamp_micros + 32400000000)) - hour(s.signup_local) AS BIGINT) AS hours,
       CASE WHEN (CAST(make_timestamp(e.timestamp_micros + 32400000000) AS DATE) - CAST(s.signup_local AS DATE)) * 24 + hour(make_timestamp(e.timestamp_micros + 32400000000)) - hour(s.signup_local) >= 0 THEN CAST(floor(((CAST(make_timestamp(e.timestamp_micros + 32400000000) AS DATE) - CAST(s.signup_local AS DATE)) * 24 + hour(make_timestamp(e.timestamp_micros + 32400000000)) - hour(s.signup_local)) / 168) AS BIGINT) END AS signup_week_number
FROM user_events e JOIN s ON s.user_id = e.user_id
WHERE e.timestamp_micros IS NOT NULL

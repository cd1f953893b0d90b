-- Share of each weekly signup cohort active in each of the eight following weeks.
WITH c AS (
    SELECT user_id, signup_local, CAST(date_trunc('week', CAST(signup_local AS DATE)) AS DATE) AS signup_week FROM (
        SELECT CAST(id AS VARCHAR) AS user_id, make_timestamp(epoch_us(min(created_at)) + 32400000000) AS signup_local
        FROM new_users GROUP BY id)
    WHERE CAST(signup_local AS DATE) BETWEEN DATE '$start_date' AND DATE '$end_date'
),
sizes AS (SELECT signup_week, count(*) AS cohort_size FROM c GROUP BY 1),
act AS (
    SELECT DISTINCT c.user_id, c.signup_week, CAST(floor(((CAST(make_timestamp(e.timestamp_micros + 32400000000) AS DATE) - CAST(c.signup_local AS DATE)) * 24 + hour(make_timestamp(e.timestamp_micros + 32400000000)) - hour(c.signup_local)) / 168) AS INTEGER) AS week_number
    FROM user_events e JOIN c ON c.user_id = e.user_id
    WHERE e.timestamp_micros IS NOT NULL AND e.event_name IN ($activity) AND (CAST(make_timestamp(e.timestamp_micros + 32400000000) AS DATE) - CAST(c.signup_local AS DATE)) * 24 + hour(make_timestamp(e.timestamp_micros + 32400000000)) - hour(c.signup_local) >= 0
)
SELECT z.signup_week, CAST(w.n AS INTEGER) AS week_number, z.cohort_size,
       count(a.user_id) AS active_users, count(a.user_id) / z.cohort_size AS rate
FROM sizes z CROSS JOIN range(0, 8) AS w(n)
LEFT JOIN act a ON a.signup_week = z.signup_week AND a.week_number = w.n
GROUP BY 1, 2, 3

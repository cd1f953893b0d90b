-- Distinct labelled session events over all names and shards.
WITH ev AS (
    SELECT DISTINCT b.user_dim.user_id AS user_id, p.value.int_value AS session, e.name AS event_name,
           e.timestamp_micros AS us
    FROM app_events b, unnest(b.event_dim) AS t(e), unnest(e.params) AS u(p)
    WHERE p.key = 'ga_session_id'
)
SELECT user_id, session, event_name, make_timestamp(us) AS event_time FROM ev

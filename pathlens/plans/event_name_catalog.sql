-- Every delivered flat event name with volume and canonical form.
SELECT event_name, count(*) AS rows, count(DISTINCT user_id) AS users,
       lower(regexp_replace(event_name, '^\s+|\s+$$', '', 'g')) AS canonical,
       event_name = lower(regexp_replace(event_name, '^\s+|\s+$$', '', 'g')) AS is_canonical
FROM user_events GROUP BY event_name

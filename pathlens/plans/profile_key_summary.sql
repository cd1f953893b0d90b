-- Size and shape of each profile attribute key.
SELECT key, count(*) AS rows, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE string_value IS NULL) AS null_values,
       count(DISTINCT string_value) AS distinct_values, CAST(max(length(string_value)) AS INTEGER) AS max_chars
FROM user_profiles GROUP BY key

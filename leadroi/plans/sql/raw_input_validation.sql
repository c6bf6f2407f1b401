SELECT 'web_sessions' AS table_name, count(*) AS n_rows,
  count(*) FILTER (WHERE start_time IS NULL OR start_time < TIMESTAMP '2000-01-01 00:00:00') AS n_rejected
FROM web_sessions
UNION ALL
SELECT 'ga_traffic', count(*), count(*) FILTER (WHERE dateHourMinute IS NULL
  OR NOT regexp_full_match(dateHourMinute, '[0-9]{12}') OR try_strptime(dateHourMinute, '%Y%m%d%H%M') IS NULL)
FROM ga_traffic
UNION ALL
SELECT 'li_daily', count(*), count(*) FILTER (WHERE
  try_strptime(printf('%04d-%02d-%02d', start_year, start_month, start_day), '%Y-%m-%d') IS NULL)
FROM li_daily
UNION ALL
SELECT 'tracked_calls', count(*), count(*) FILTER (WHERE dateStartGMT IS NULL) FROM tracked_calls
UNION ALL
SELECT 'web_forms', count(*), count(*) FILTER (WHERE leadDate IS NULL) FROM web_forms

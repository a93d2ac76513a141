WITH launches AS (
  SELECT dt, json_extract_string(line, '$.mid') AS mid
  FROM (SELECT dt, line FROM start_log_lines WHERE CASE WHEN coalesce(contains(line, 'start'), false) THEN coalesce(regexp_full_match(line, '(?s)[\x00-\x20]*\{.*\}[\x00-\x20]*'), false) ELSE coalesce(regexp_full_match(regexp_replace(line, '\|+$', ''), '[0-9]{13}\|[\x00-\x20]*\{[^|]*\}[\x00-\x20]*'), false) END)
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), days AS (
  SELECT DISTINCT mid, CAST(dt AS DATE) AS day FROM launches
  WHERE mid <> '' AND regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(dt AS DATE) IS NOT NULL
), reported AS (SELECT DISTINCT day FROM days),
firsts AS (SELECT mid, min(day) AS day FROM days GROUP BY mid)
SELECT strftime(r.day, '%Y-%m-%d') AS dt,
  (SELECT count(DISTINCT mid) FROM days d WHERE d.day = r.day) AS day_devices,
  (SELECT count(DISTINCT mid) FROM days d WHERE d.day BETWEEN date_trunc('week', r.day) AND r.day) AS week_devices,
  (SELECT count(DISTINCT mid) FROM days d WHERE d.day BETWEEN date_trunc('month', r.day) AND r.day) AS month_devices,
  (SELECT count(*) FROM firsts f WHERE f.day = r.day) AS new_devices
FROM reported r

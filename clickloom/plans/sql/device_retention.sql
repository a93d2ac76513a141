WITH launches AS (
  SELECT dt, json_extract_string(line, '$.mid') AS mid
  FROM (SELECT dt, line FROM start_log_lines WHERE CASE WHEN coalesce(contains(line, 'start'), false) THEN coalesce(regexp_full_match(line, '(?s)[\x00-\x20]*\{.*\}[\x00-\x20]*'), false) ELSE coalesce(regexp_full_match(regexp_replace(line, '\|+$', ''), '[0-9]{13}\|[\x00-\x20]*\{[^|]*\}[\x00-\x20]*'), false) END)
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), days AS (
  SELECT DISTINCT mid, CAST(dt AS DATE) AS day FROM launches
  WHERE mid <> '' AND regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(dt AS DATE) IS NOT NULL
), firsts AS (SELECT mid, min(day) AS first_day FROM days GROUP BY mid),
sizes AS (SELECT first_day, count(*) AS n FROM firsts GROUP BY first_day)
SELECT strftime(f.first_day, '%Y-%m-%d') AS first_dt, CAST(d.day - f.first_day AS INTEGER) AS days_after,
  count(*) AS devices, count(*) / any_value(s.n) AS rate
FROM days d JOIN firsts f USING (mid) JOIN sizes s USING (first_day)
GROUP BY f.first_day, d.day

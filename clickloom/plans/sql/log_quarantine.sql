WITH lines AS (
  SELECT dt, 'start' AS kind, line FROM start_log_lines UNION ALL SELECT dt, 'event', line FROM event_log_lines
), judged AS (
  SELECT *, coalesce(contains(line, 'start'), false) AS starts, regexp_replace(line, '\|+$', '') AS stripped,
         coalesce(regexp_full_match(line, '(?s)[\x00-\x20]*\{.*\}[\x00-\x20]*'), false) AS good_start,
         coalesce(regexp_full_match(regexp_replace(line, '\|+$', ''), '[0-9]{13}\|[\x00-\x20]*\{[^|]*\}[\x00-\x20]*'), false) AS good_event
  FROM lines
)
SELECT dt, kind,
       CASE WHEN line IS NULL THEN 'null'
            WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
            WHEN starts AND good_event THEN 'event_with_start'
            WHEN starts THEN 'start_body'
            WHEN len(string_split(stripped, '|')) <> 2 THEN 'parts'
            WHEN NOT regexp_full_match(string_split(stripped, '|')[1], '[0-9]{13}') THEN 'server_time'
            ELSE 'body' END AS reason, line
FROM judged WHERE NOT CASE WHEN starts THEN good_start ELSE good_event END

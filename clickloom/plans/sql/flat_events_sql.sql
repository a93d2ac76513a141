-- compare parsed: event_json
WITH split AS (
  SELECT dt, string_split(regexp_replace(line, '\|+$', ''), '|') AS parts
  FROM event_log_lines WHERE line IS NOT NULL
), base AS (
  SELECT dt, parts[1] AS server_time, parts[2] AS body FROM split WHERE len(parts) = 2
), good AS (
  SELECT * FROM base
  WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.cm') = 'OBJECT' ELSE false END
), events AS (
  SELECT g.*, unnest(json_extract(body, '$.et[*]')) AS ev
  FROM good g WHERE json_type(body, '$.et') = 'ARRAY'
), named AS (
  SELECT * FROM events
  WHERE json_type(ev) = 'OBJECT' AND json_type(ev, '$.en') IS NOT NULL AND json_type(ev, '$.en') <> 'NULL'
)
SELECT dt, server_time, json_extract_string(ev, '$.en') AS event_name, ev AS event_json
FROM named

WITH launches AS (
SELECT dt, json_extract_string(line, '$."mid"') AS mid, json_extract_string(line, '$."uid"') AS uid, json_extract_string(line, '$."vc"') AS vc, json_extract_string(line, '$."vn"') AS vn, json_extract_string(line, '$."l"') AS l, json_extract_string(line, '$."sr"') AS sr, json_extract_string(line, '$."os"') AS os, json_extract_string(line, '$."ar"') AS ar, json_extract_string(line, '$."md"') AS md, json_extract_string(line, '$."ba"') AS ba, json_extract_string(line, '$."sv"') AS sv, json_extract_string(line, '$."g"') AS g, json_extract_string(line, '$."hw"') AS hw, json_extract_string(line, '$."t"') AS t, json_extract_string(line, '$."nw"') AS nw, json_extract_string(line, '$."ln"') AS ln, json_extract_string(line, '$."la"') AS la, json_extract_string(line, '$."entry"') AS entry, json_extract_string(line, '$."open_ad_type"') AS open_ad_type, json_extract_string(line, '$."action"') AS action, json_extract_string(line, '$."loading_time"') AS loading_time, json_extract_string(line, '$."detail"') AS detail, json_extract_string(line, '$."extend1"') AS extend1, json_extract_string(line, '$."en"') AS en
FROM (SELECT dt, line FROM start_log_lines WHERE CASE WHEN coalesce(contains(line, 'start'), false) THEN coalesce(regexp_full_match(line, '(?s)[\x00-\x20]*\{.*\}[\x00-\x20]*'), false) ELSE coalesce(regexp_full_match(regexp_replace(line, '\|+$', ''), '[0-9]{13}\|[\x00-\x20]*\{[^|]*\}[\x00-\x20]*'), false) END)
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), base AS (
WITH split AS (
  SELECT dt, string_split(regexp_replace(line, '\|+$', ''), '|') AS parts
  FROM event_log_lines WHERE line IS NOT NULL
), base AS (
  SELECT dt, parts[1] AS server_time, parts[2] AS body FROM split WHERE len(parts) = 2
), good AS (
  SELECT * FROM base
  WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.cm') = 'OBJECT' ELSE false END
)
SELECT dt, json_extract_string(body, '$.cm."mid"') AS mid, json_extract_string(body, '$.cm."uid"') AS uid, json_extract_string(body, '$.cm."vc"') AS vc, json_extract_string(body, '$.cm."vn"') AS vn, json_extract_string(body, '$.cm."l"') AS l, json_extract_string(body, '$.cm."sr"') AS sr, json_extract_string(body, '$.cm."os"') AS os, json_extract_string(body, '$.cm."ar"') AS ar, json_extract_string(body, '$.cm."md"') AS md, json_extract_string(body, '$.cm."ba"') AS ba, json_extract_string(body, '$.cm."sv"') AS sv, json_extract_string(body, '$.cm."g"') AS g, json_extract_string(body, '$.cm."hw"') AS hw, json_extract_string(body, '$.cm."t"') AS t, json_extract_string(body, '$.cm."nw"') AS nw, json_extract_string(body, '$.cm."ln"') AS ln, json_extract_string(body, '$.cm."la"') AS la,
  json_extract(body, '$.et') AS et, server_time
FROM good
), flat AS (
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
SELECT dt, json_extract_string(body, '$.cm."mid"') AS mid, json_extract_string(body, '$.cm."uid"') AS uid, json_extract_string(body, '$.cm."vc"') AS vc, json_extract_string(body, '$.cm."vn"') AS vn, json_extract_string(body, '$.cm."l"') AS l, json_extract_string(body, '$.cm."sr"') AS sr, json_extract_string(body, '$.cm."os"') AS os, json_extract_string(body, '$.cm."ar"') AS ar, json_extract_string(body, '$.cm."md"') AS md, json_extract_string(body, '$.cm."ba"') AS ba, json_extract_string(body, '$.cm."sv"') AS sv, json_extract_string(body, '$.cm."g"') AS g, json_extract_string(body, '$.cm."hw"') AS hw, json_extract_string(body, '$.cm."t"') AS t, json_extract_string(body, '$.cm."nw"') AS nw, json_extract_string(body, '$.cm."ln"') AS ln, json_extract_string(body, '$.cm."la"') AS la,
  server_time, json_extract_string(ev, '$.en') AS event_name, ev AS event_json
FROM named
), crashes AS (SELECT vn, mid FROM flat WHERE event_name = 'error'),
versions AS (SELECT vn, mid FROM launches WHERE vn <> '' UNION ALL SELECT vn, mid FROM base WHERE vn <> ''),
a AS (SELECT vn, count(DISTINCT nullif(mid, '')) AS devices FROM versions GROUP BY vn),
b AS (
  SELECT vn, count(*) AS launches, count(*) FILTER (WHERE action = '2') AS failures,
         median(CAST(loading_time AS BIGINT)) FILTER (WHERE action = '1' AND regexp_full_match(loading_time, '[0-9]{1,9}')) AS median_load
  FROM (SELECT vn, action, CASE WHEN regexp_full_match(loading_time, '[0-9]{1,9}') THEN loading_time END AS loading_time FROM launches) GROUP BY vn
), c AS (SELECT vn, count(*) AS crashes, count(DISTINCT nullif(mid, '')) AS crash_devices FROM crashes GROUP BY vn)
SELECT vn, devices, coalesce(launches, 0) AS launches, coalesce(failures, 0) AS failures, failures / nullif(launches, 0) AS failure_rate, median_load,
       coalesce(crashes, 0) AS crashes, coalesce(crash_devices, 0) AS crash_devices, coalesce(crash_devices, 0) / nullif(devices, 0) AS crash_rate
FROM a LEFT JOIN b USING (vn) LEFT JOIN c USING (vn)

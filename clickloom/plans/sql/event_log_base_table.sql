-- compare parsed: et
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

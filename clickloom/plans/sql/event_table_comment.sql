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
  server_time, json_extract_string(ev, '$.ett') AS ett,
  CASE WHEN regexp_full_match(json_extract_string(ev, '$.kv."comment_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(ev, '$.kv."comment_id"') AS INTEGER) END AS comment_id,
  CASE WHEN regexp_full_match(json_extract_string(ev, '$.kv."userid"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(ev, '$.kv."userid"') AS INTEGER) END AS userid,
  CASE WHEN regexp_full_match(json_extract_string(ev, '$.kv."p_comment_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(ev, '$.kv."p_comment_id"') AS INTEGER) END AS p_comment_id,
  json_extract_string(ev, '$.kv."content"') AS content,
  json_extract_string(ev, '$.kv."addtime"') AS addtime,
  CASE WHEN regexp_full_match(json_extract_string(ev, '$.kv."other_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(ev, '$.kv."other_id"') AS INTEGER) END AS other_id,
  CASE WHEN regexp_full_match(json_extract_string(ev, '$.kv."praise_count"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(ev, '$.kv."praise_count"') AS INTEGER) END AS praise_count,
  CASE WHEN regexp_full_match(json_extract_string(ev, '$.kv."reply_count"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(ev, '$.kv."reply_count"') AS INTEGER) END AS reply_count
FROM named WHERE json_extract_string(ev, '$.en') = 'comment'

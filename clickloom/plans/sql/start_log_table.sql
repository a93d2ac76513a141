SELECT dt, json_extract_string(line, '$."mid"') AS mid, json_extract_string(line, '$."uid"') AS uid, json_extract_string(line, '$."vc"') AS vc, json_extract_string(line, '$."vn"') AS vn, json_extract_string(line, '$."l"') AS l, json_extract_string(line, '$."sr"') AS sr, json_extract_string(line, '$."os"') AS os, json_extract_string(line, '$."ar"') AS ar, json_extract_string(line, '$."md"') AS md, json_extract_string(line, '$."ba"') AS ba, json_extract_string(line, '$."sv"') AS sv, json_extract_string(line, '$."g"') AS g, json_extract_string(line, '$."hw"') AS hw, json_extract_string(line, '$."t"') AS t, json_extract_string(line, '$."nw"') AS nw, json_extract_string(line, '$."ln"') AS ln, json_extract_string(line, '$."la"') AS la, json_extract_string(line, '$."entry"') AS entry, json_extract_string(line, '$."open_ad_type"') AS open_ad_type, json_extract_string(line, '$."action"') AS action, json_extract_string(line, '$."loading_time"') AS loading_time, json_extract_string(line, '$."detail"') AS detail, json_extract_string(line, '$."extend1"') AS extend1, json_extract_string(line, '$."en"') AS en
FROM (SELECT dt, line FROM start_log_lines WHERE CASE WHEN coalesce(contains(line, 'start'), false) THEN coalesce(regexp_full_match(line, '(?s)[\x00-\x20]*\{.*\}[\x00-\x20]*'), false) ELSE coalesce(regexp_full_match(regexp_replace(line, '\|+$', ''), '[0-9]{13}\|[\x00-\x20]*\{[^|]*\}[\x00-\x20]*'), false) END)
WHERE json_valid(line) AND json_type(line) = 'OBJECT'

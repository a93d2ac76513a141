-- compare parsed: event_json
WITH feed AS (SELECT DISTINCT feed_partition, record_offset, broker_time, value AS line FROM log_feed),
kept AS (
  SELECT feed_partition, record_offset, broker_time, line,
         CASE WHEN contains(line, 'start') THEN 'topic_start' ELSE 'topic_event' END AS topic
  FROM feed WHERE CASE WHEN coalesce(contains(line, 'start'), false) THEN coalesce(regexp_full_match(line, '(?s)[\x00-\x20]*\{.*\}[\x00-\x20]*'), false) ELSE coalesce(regexp_full_match(regexp_replace(line, '\|+$', ''), '[0-9]{13}\|[\x00-\x20]*\{[^|]*\}[\x00-\x20]*'), false) END
), split AS (
  SELECT feed_partition, record_offset, strftime(broker_time + INTERVAL 8 HOUR, '%Y-%m-%d') AS dt,
         string_split(regexp_replace(line, '\|+$', ''), '|') AS parts
  FROM kept WHERE topic = 'topic_event'
), base AS (
  SELECT feed_partition, record_offset, dt, parts[1] AS server_time, parts[2] AS body FROM split WHERE len(parts) = 2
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
SELECT feed_partition, record_offset, dt, json_extract_string(body, '$.cm."mid"') AS mid,
  json_extract_string(body, '$.cm."uid"') AS uid, server_time,
  json_extract_string(ev, '$.en') AS event_name, ev AS event_json
FROM named

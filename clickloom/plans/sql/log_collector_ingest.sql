WITH feed AS (SELECT DISTINCT feed_partition, record_offset, broker_time, value AS line FROM log_feed),
kept AS (
  SELECT feed_partition, record_offset, broker_time, line,
         CASE WHEN contains(line, 'start') THEN 'topic_start' ELSE 'topic_event' END AS topic
  FROM feed WHERE CASE WHEN coalesce(contains(line, 'start'), false) THEN coalesce(regexp_full_match(line, '(?s)[\x00-\x20]*\{.*\}[\x00-\x20]*'), false) ELSE coalesce(regexp_full_match(regexp_replace(line, '\|+$', ''), '[0-9]{13}\|[\x00-\x20]*\{[^|]*\}[\x00-\x20]*'), false) END
)
SELECT feed_partition, record_offset, line, topic FROM kept

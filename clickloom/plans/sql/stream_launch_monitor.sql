WITH feed AS (SELECT DISTINCT feed_partition, record_offset, broker_time, value AS line FROM log_feed),
launches AS (
  SELECT strftime(broker_time + INTERVAL 8 HOUR, '%Y-%m-%d %H') AS hour, json_extract_string(line, '$.action') AS action
  FROM feed
  WHERE contains(line, 'start') AND regexp_full_match(line, '(?s)[\x00-\x20]*\{.*\}[\x00-\x20]*')
    AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
)
SELECT hour, count(*) AS launches, count(*) FILTER (WHERE action = '2') AS failures
FROM launches GROUP BY hour

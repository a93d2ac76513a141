SELECT DISTINCT feed_partition, record_offset,
       CASE WHEN contains(value, 'start') THEN 'topic_start' ELSE 'topic_event' END AS topic
FROM log_feed

SELECT * FROM (SELECT 'start' AS kind, dt, line FROM start_log_lines UNION ALL SELECT 'event' AS kind, dt, line FROM event_log_lines) WHERE line IS NOT NULL

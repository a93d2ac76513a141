SELECT dt, line FROM event_log_lines WHERE coalesce(regexp_full_match(regexp_replace(line, '\|+$', ''), '[0-9]{13}\|[\x00-\x20]*\{[^|]*\}[\x00-\x20]*'), false)

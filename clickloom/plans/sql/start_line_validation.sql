SELECT dt, line FROM start_log_lines WHERE coalesce(regexp_full_match(line, '(?s)[\x00-\x20]*\{.*\}[\x00-\x20]*'), false)

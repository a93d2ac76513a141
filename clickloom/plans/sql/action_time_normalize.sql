SELECT action_time, ts, epoch_ms(ts) AS epoch_ms, ts IS NOT NULL AS time_ok
FROM (SELECT action_time, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(action_time || ':00', '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}') THEN try_strptime(action_time || ':00:00', '%Y-%m-%d %H:%M:%S') END AS ts FROM visit_actions)

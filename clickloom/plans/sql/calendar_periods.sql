SELECT action_time,
  date_trunc('day', ts) AS day_start,
  date_trunc('day', ts) - INTERVAL 1 DAY AS shifted_day,
  CAST(date_trunc('week', ts) AS DATE) AS week_start,
  CAST(date_trunc('month', ts) AS DATE) AS month_start,
  CAST(date_trunc('month', ts) - INTERVAL 1 MONTH AS DATE) AS prev_month_start,
  strftime(date_trunc('month', ts) - INTERVAL 1 MONTH, '%Y-%m') AS back_month,
  CAST(date_trunc('month', ts) - INTERVAL 1 MONTH AS DATE) AS back_month_start,
  last_day(CAST(date_trunc('month', ts) - INTERVAL 1 MONTH AS DATE)) AS back_month_end
FROM (SELECT action_time, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(action_time || ':00', '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}') THEN try_strptime(action_time || ':00:00', '%Y-%m-%d %H:%M:%S') END AS ts FROM visit_actions)

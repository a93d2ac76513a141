WITH timed AS (
  SELECT session_id, user_id, search_keyword, click_category_id,
         CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM visit_actions
), sessions AS (
  SELECT session_id,
         min(user_id) AS user_id,
         list_sort(list_distinct(list(search_keyword))) AS keywords,
         list_sort(list_distinct(list(click_category_id))) AS click_categories,
         min(ts) AS start_time,
         max(ts) AS end_time,
         date_diff('second', min(ts), max(ts)) AS visit_len,
         count(*) AS step_len
  FROM timed GROUP BY session_id
)
SELECT user_id, count(*) AS sessions, CAST(sum(visit_len) * 1000 AS BIGINT) AS total_ms,
  CASE WHEN (sum(visit_len) * 1000 + 500) // 1000 < 60 THEN CAST((sum(visit_len) * 1000 + 500) // 1000 AS VARCHAR) || '秒'
       WHEN (sum(visit_len) * 1000 + 500) // 1000 < 3600 THEN CAST(((sum(visit_len) * 1000 + 500) // 1000) // 60 AS VARCHAR) || '分' || CAST(((sum(visit_len) * 1000 + 500) // 1000) % 60 AS VARCHAR) || '秒'
       ELSE CAST(((sum(visit_len) * 1000 + 500) // 1000) // 3600 AS VARCHAR) || '时' || CAST((((sum(visit_len) * 1000 + 500) // 1000) % 3600) // 60 AS VARCHAR) || '分' || CAST(((sum(visit_len) * 1000 + 500) // 1000) % 60 AS VARCHAR) || '秒' END AS label
FROM sessions WHERE user_id IS NOT NULL AND visit_len IS NOT NULL GROUP BY user_id

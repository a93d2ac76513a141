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
), joined AS (
  SELECT s.*, u.age, u.city, u.sex, u.professional
  FROM sessions s JOIN user_profiles u ON s.user_id = u.user_id
)
SELECT bucket, count(*) AS sessions FROM (SELECT CASE WHEN visit_len BETWEEN 1 AND 3 THEN '1s_3s' WHEN visit_len BETWEEN 4 AND 6 THEN '4s_6s'
            WHEN visit_len BETWEEN 7 AND 9 THEN '7s_9s' WHEN visit_len BETWEEN 10 AND 30 THEN '10s_30s'
            WHEN visit_len BETWEEN 31 AND 60 THEN '30s_60s' WHEN visit_len BETWEEN 61 AND 180 THEN '1m_3m'
            WHEN visit_len BETWEEN 181 AND 600 THEN '3m_10m' WHEN visit_len BETWEEN 601 AND 1800 THEN '10m_30m'
            WHEN visit_len >= 1801 THEN '30m' END AS bucket FROM joined) WHERE bucket IS NOT NULL GROUP BY bucket

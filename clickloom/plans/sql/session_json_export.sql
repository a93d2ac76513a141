-- compare parsed: json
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
SELECT session_id, json_object(
  'sessionId', session_id, 'userId', user_id, 'keyWords', keywords, 'click_category', click_categories,
  'startTime', strftime(start_time, '%Y-%m-%d %H:%M:%S'), 'endTime', strftime(end_time, '%Y-%m-%d %H:%M:%S'),
  'visitLen', visit_len, 'stepLen', step_len, 'age', age, 'city', city, 'sex', sex, 'professional', professional) AS json
FROM joined

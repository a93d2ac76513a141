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
), timed_rows AS (
  SELECT *, strftime(start_time, '%Y-%m-%d %H') AS hour FROM joined WHERE start_time IS NOT NULL
), hours AS (
  SELECT substr(hour, 1, 10) AS day, hour, count(*) AS sessions FROM timed_rows GROUP BY hour
), quota AS (
  SELECT day, hour, sessions,
         least(sessions, CAST(floor(CAST(sessions AS DOUBLE) / CAST(sum(sessions) OVER (PARTITION BY day) AS DOUBLE) * 100.0) AS BIGINT)) AS quota
  FROM hours
), ranked AS (
  SELECT t.*, row_number() OVER (PARTITION BY hour ORDER BY md5('42:' || session_id), session_id) AS rn
  FROM timed_rows t
), drawn AS (
  SELECT r.* FROM ranked r JOIN quota q ON r.hour = q.hour WHERE r.rn <= q.quota
)
SELECT day, hour, sessions, quota FROM quota

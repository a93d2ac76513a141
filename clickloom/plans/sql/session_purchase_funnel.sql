WITH timed AS (
  SELECT session_id, search_keyword IS NOT NULL AS searches, coalesce(click_category_id <> -1, false) AS clicks,
         coalesce(order_category_ids <> '', false) AS orders, coalesce(pay_category_ids <> '', false) AS pays,
         CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM visit_actions
), s1 AS (SELECT session_id, min(ts) AS reached FROM timed WHERE searches AND ts IS NOT NULL GROUP BY session_id),
s2 AS (SELECT session_id, min(ts) AS reached FROM timed JOIN s1 USING (session_id) WHERE clicks AND ts >= reached GROUP BY session_id),
s3 AS (SELECT session_id, min(ts) AS reached FROM timed JOIN s2 USING (session_id) WHERE orders AND ts >= reached GROUP BY session_id),
s4 AS (SELECT session_id, min(ts) AS reached FROM timed JOIN s3 USING (session_id) WHERE pays AND ts >= reached GROUP BY session_id),
counts AS (
  SELECT 1 AS step, 'search' AS stage, count(*) AS sessions FROM s1 UNION ALL SELECT 2, 'click', count(*) FROM s2
  UNION ALL SELECT 3, 'order', count(*) FROM s3 UNION ALL SELECT 4, 'pay', count(*) FROM s4
)
SELECT step, stage, sessions, sessions / nullif(lag(sessions) OVER (ORDER BY step), 0) AS rate FROM counts

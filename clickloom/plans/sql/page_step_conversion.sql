WITH views AS (
  SELECT DISTINCT session_id, page_id,
         CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM visit_actions
), steps AS (
  SELECT page_id AS from_page, lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS to_page
  FROM views WHERE ts IS NOT NULL
), pages AS (SELECT from_page, count(*) AS views FROM steps GROUP BY from_page)
SELECT from_page, to_page, count(*) AS steps, count(*) / any_value(views) AS rate
FROM steps JOIN pages USING (from_page) WHERE to_page IS NOT NULL GROUP BY from_page, to_page

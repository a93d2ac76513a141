WITH flags AS (
  SELECT click_category_id, order_category_ids, pay_category_ids,
         coalesce(click_category_id <> -1, false) AS has_click,
         coalesce(length(order_category_ids) > 0, false) AS has_order,
         coalesce(length(pay_category_ids) > 0, false) AS has_pay
  FROM visit_actions
), order_tokens AS (
  SELECT unnest(string_split(order_category_ids, ',')) AS tok, NOT has_click AS listed FROM flags WHERE has_order
), pay_tokens AS (
  SELECT unnest(string_split(pay_category_ids, ',')) AS tok, NOT has_click AND NOT has_order AS listed FROM flags WHERE has_pay
), mentions AS (
  SELECT click_category_id AS category_id, 'click' AS kind, true AS listed FROM flags WHERE has_click
  UNION ALL
  SELECT TRY_CAST(regexp_extract(tok, '^ *(-?[0-9]+) *$', 1) AS BIGINT), 'order', listed
  FROM order_tokens WHERE regexp_full_match(tok, ' *-?[0-9]+ *') AND TRY_CAST(regexp_extract(tok, '^ *(-?[0-9]+) *$', 1) AS BIGINT) IS NOT NULL
  UNION ALL
  SELECT TRY_CAST(regexp_extract(tok, '^ *(-?[0-9]+) *$', 1) AS BIGINT), 'pay', listed
  FROM pay_tokens WHERE regexp_full_match(tok, ' *-?[0-9]+ *') AND TRY_CAST(regexp_extract(tok, '^ *(-?[0-9]+) *$', 1) AS BIGINT) IS NOT NULL
)
SELECT category_id, count(*) AS clicks FROM mentions WHERE kind = 'click' GROUP BY category_id

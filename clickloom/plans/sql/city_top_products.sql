WITH counts AS (
  SELECT city_id, click_product_id AS product_id, count(*) AS clicks FROM visit_actions
  WHERE city_id IS NOT NULL AND click_product_id <> -1 GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY city_id ORDER BY clicks DESC, product_id) AS INTEGER) AS rank FROM counts
), catalogue AS (
  SELECT DISTINCT product_id, product_name,
    CASE WHEN json_valid(extend_info) AND json_extract_string(extend_info, '$.product_status') IN ('0', '1')
         THEN CAST(json_extract_string(extend_info, '$.product_status') AS INTEGER) END AS product_status
  FROM product_catalog
)
SELECT city_id, rank, product_id, product_name, product_status, clicks FROM ranked LEFT JOIN catalogue USING (product_id) WHERE rank <= 10

SELECT DISTINCT product_id, product_name,
  CASE WHEN json_valid(extend_info)
        AND regexp_full_match(json_extract_string(extend_info, '$.product_status'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(extend_info, '$.product_status') AS INTEGER) END AS product_status
FROM product_catalog

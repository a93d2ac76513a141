SELECT 'user_visit_action' AS table_name, count(*) AS rows FROM visit_actions
UNION ALL SELECT 'user_info', count(*) FROM user_profiles
UNION ALL SELECT 'product_info', count(*) FROM product_catalog

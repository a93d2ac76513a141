WITH orders AS (
  SELECT row_number() OVER () AS id, string_split(order_product_ids, ',') AS tokens FROM visit_actions WHERE order_product_ids <> ''
), items AS (
  SELECT DISTINCT id, TRY_CAST(trim(token, ' ') AS BIGINT) AS product_id
  FROM (SELECT id, unnest(tokens) AS token FROM orders) WHERE regexp_full_match(token, ' *-?[0-9]+ *')
), bought AS (SELECT * FROM items WHERE product_id <> -1),
held AS (SELECT product_id, count(*) AS held FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS related_id, count(*) AS together
  FROM bought a JOIN bought b ON a.id = b.id AND a.product_id <> b.product_id GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, related_id) AS rank FROM pairs
), names AS (SELECT product_id AS related_id, any_value(product_name) AS related_name FROM product_catalog GROUP BY product_id)
SELECT product_id, rank, related_id, related_name, together, together / held AS share
FROM ranked JOIN held USING (product_id) LEFT JOIN names USING (related_id) WHERE rank <= 10

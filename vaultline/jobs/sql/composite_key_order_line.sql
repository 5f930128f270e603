-- Composite key of (order_id, line_no, product_code), '-'-joined, NULL as ''.
WITH combos AS (SELECT DISTINCT order_id, line_no, product_code FROM shop_order_line),
joined AS (
  SELECT *, coalesce(CAST(order_id AS VARCHAR), '') || '-' || coalesce(CAST(line_no AS VARCHAR), '') || '-'
            || coalesce(product_code, '') AS j
  FROM combos)
SELECT order_id, line_no, product_code,
       CASE WHEN j = '--' THEN unhex(repeat('0', 32)) ELSE unhex(md5(j)) END AS hk_order_line
FROM joined

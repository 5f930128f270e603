-- Product hub in one statement: each product's first batch, then its earliest row.
WITH staged AS (
  SELECT batch_no, product_code, load_ts AS last_updated, src_system AS dv_source FROM pim_product
  UNION ALL SELECT batch_no, product_code, load_ts, src_system FROM shop_order_line
  UNION ALL SELECT 1, NULL, TIMESTAMP '1900-01-01 00:00:00', 'System'),
keyed AS (
  SELECT *, CASE WHEN coalesce(product_code, '') = '' THEN unhex(repeat('0', 32))
                 ELSE unhex(md5(product_code)) END AS hk_product
  FROM staged),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hk_product
                               ORDER BY batch_no, last_updated, dv_source, product_code NULLS FIRST) AS rn
  FROM keyed)
SELECT hk_product, product_code, last_updated, dv_source FROM ranked WHERE rn = 1

-- Order hub in one statement: each order's first batch, then its earliest row.
WITH staged AS (
  SELECT batch_no, order_id, load_ts AS last_updated, src_system AS dv_source FROM shop_order
  UNION ALL SELECT batch_no, order_id, load_ts, src_system FROM shop_order_line
  UNION ALL SELECT 1, NULL, TIMESTAMP '1900-01-01 00:00:00', 'System'),
keyed AS (
  SELECT *, CASE WHEN order_id IS NULL THEN unhex(repeat('0', 32))
                 ELSE unhex(md5(CAST(order_id AS VARCHAR))) END AS hk_order
  FROM staged),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hk_order ORDER BY batch_no, last_updated, dv_source) AS rn FROM keyed)
SELECT hk_order, order_id, last_updated, dv_source FROM ranked WHERE rn = 1

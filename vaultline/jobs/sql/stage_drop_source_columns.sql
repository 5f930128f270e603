-- Shop orders staged with metadata and keys only, plus the ghost row.
SELECT src_system AS dv_source, load_ts AS last_updated,
  CASE WHEN order_id IS NULL THEN unhex(repeat('0', 32)) ELSE unhex(md5(CAST(order_id AS VARCHAR))) END AS hk_order,
  CASE WHEN coalesce(cust_no, '') = '' THEN unhex(repeat('0', 32)) ELSE unhex(md5(cust_no)) END AS hk_customer,
  CASE WHEN coalesce(CAST(order_id AS VARCHAR), '') || '-' || coalesce(cust_no, '') = '-' THEN unhex(repeat('0', 32))
       ELSE unhex(md5(coalesce(CAST(order_id AS VARCHAR), '') || '-' || coalesce(cust_no, ''))) END AS hk_order_customer
FROM shop_order
UNION ALL
SELECT 'System', TIMESTAMP '1900-01-01 00:00:00', unhex(repeat('0', 32)), unhex(repeat('0', 32)), unhex(repeat('0', 32))

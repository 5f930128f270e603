-- Order-customer link in one statement: each relationship's first batch, then its earliest row.
WITH staged AS (
  SELECT batch_no, CAST(order_id AS VARCHAR) AS o, cust_no AS c, load_ts AS last_updated, src_system AS dv_source
  FROM shop_order
  UNION ALL SELECT 1, NULL, NULL, TIMESTAMP '1900-01-01 00:00:00', 'System'),
keyed AS (
  SELECT *,
    CASE WHEN coalesce(o, '') || '-' || coalesce(c, '') = '-' THEN unhex(repeat('0', 32))
         ELSE unhex(md5(coalesce(o, '') || '-' || coalesce(c, ''))) END AS hk_order_customer,
    CASE WHEN coalesce(o, '') = '' THEN unhex(repeat('0', 32)) ELSE unhex(md5(o)) END AS hk_order,
    CASE WHEN coalesce(c, '') = '' THEN unhex(repeat('0', 32)) ELSE unhex(md5(c)) END AS hk_customer
  FROM staged),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hk_order_customer ORDER BY batch_no, last_updated, dv_source) AS rn
  FROM keyed)
SELECT hk_order_customer, hk_order, hk_customer, last_updated, dv_source FROM ranked WHERE rn = 1

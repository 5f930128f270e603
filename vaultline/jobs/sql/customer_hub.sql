-- Customer hub in one statement: each key's first batch, then its earliest row (load time, source).
WITH staged AS (
  SELECT batch_no, cust_no, load_ts AS last_updated, src_system AS dv_source FROM crm_customer
  UNION ALL SELECT batch_no, cust_no, load_ts, src_system FROM erp_account
  UNION ALL SELECT 1, NULL, TIMESTAMP '1900-01-01 00:00:00', 'System'),
keyed AS (
  SELECT *, CASE WHEN coalesce(cust_no, '') = '' THEN unhex(repeat('0', 32)) ELSE unhex(md5(cust_no)) END AS hk_customer
  FROM staged),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hk_customer
                               ORDER BY batch_no, last_updated, dv_source, cust_no NULLS FIRST) AS rn
  FROM keyed)
SELECT hk_customer, cust_no, last_updated, dv_source FROM ranked WHERE rn = 1

-- Account-customer link in one statement: each ownership's first batch, then its earliest row.
WITH staged AS (
  SELECT batch_no, account_no AS a, cust_no AS c, load_ts AS last_updated, src_system AS dv_source FROM erp_account
  UNION ALL SELECT 1, NULL, NULL, TIMESTAMP '1900-01-01 00:00:00', 'System'),
keyed AS (
  SELECT *,
    CASE WHEN coalesce(a, '') || '-' || coalesce(c, '') = '-' THEN unhex(repeat('0', 32))
         ELSE unhex(md5(coalesce(a, '') || '-' || coalesce(c, ''))) END AS hk_account_customer,
    CASE WHEN coalesce(a, '') = '' THEN unhex(repeat('0', 32)) ELSE unhex(md5(a)) END AS hk_account,
    CASE WHEN coalesce(c, '') = '' THEN unhex(repeat('0', 32)) ELSE unhex(md5(c)) END AS hk_customer
  FROM staged),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hk_account_customer ORDER BY batch_no, last_updated, dv_source) AS rn
  FROM keyed)
SELECT hk_account_customer, hk_account, hk_customer, last_updated, dv_source FROM ranked WHERE rn = 1

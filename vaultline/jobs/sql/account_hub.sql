-- Account hub in one statement: each account's first batch, then its earliest row.
WITH staged AS (
  SELECT batch_no, account_no, load_ts AS last_updated, src_system AS dv_source FROM erp_account
  UNION ALL SELECT 1, NULL, TIMESTAMP '1900-01-01 00:00:00', 'System'),
keyed AS (
  SELECT *, CASE WHEN coalesce(account_no, '') = '' THEN unhex(repeat('0', 32))
                 ELSE unhex(md5(account_no)) END AS hk_account
  FROM staged),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hk_account
                               ORDER BY batch_no, last_updated, dv_source, account_no NULLS FIRST) AS rn
  FROM keyed)
SELECT hk_account, account_no, last_updated, dv_source FROM ranked WHERE rn = 1

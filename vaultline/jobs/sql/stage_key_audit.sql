-- Dirty customer keys per source table: first matching reason, rows, first and last batch.
WITH keys AS (
  SELECT 'crm_customer' AS table_name, cust_no, batch_no FROM crm_customer
  UNION ALL SELECT 'crm_phone', cust_no, batch_no FROM crm_phone
  UNION ALL SELECT 'erp_account', cust_no, batch_no FROM erp_account
  UNION ALL SELECT 'shop_order', cust_no, batch_no FROM shop_order),
flagged AS (
  SELECT *, CASE
      WHEN cust_no IS NULL THEN 'null'
      WHEN trim(cust_no, ' ') = '' THEN 'blank'
      WHEN cust_no <> trim(cust_no, ' ') THEN 'padded'
      WHEN regexp_matches(cust_no, '[a-z]') THEN 'lower_case'
    END AS reason
  FROM keys)
SELECT table_name, cust_no, reason, count(*) AS rows, min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM flagged WHERE reason IS NOT NULL
GROUP BY table_name, cust_no, reason

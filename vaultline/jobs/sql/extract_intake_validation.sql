-- Per extract-log row: rows, distinct rows, blank business keys, late rows, usable snapshot.
WITH log AS (SELECT DISTINCT batch_no, source_name, load_ts, status FROM extract_log),
src AS (
  SELECT 'crm.customer' AS source_name, batch_no, load_ts, md5(CAST(c AS VARCHAR)) AS whole,
         (cust_no IS NULL OR trim(cust_no, ' ') = '') AS blank FROM crm_customer AS c
  UNION ALL SELECT 'crm.phone', batch_no, load_ts, md5(CAST(c AS VARCHAR)),
         (cust_no IS NULL OR trim(cust_no, ' ') = '' OR phone_type IS NULL OR trim(phone_type, ' ') = '') FROM crm_phone AS c
  UNION ALL SELECT 'erp.account', batch_no, load_ts, md5(CAST(c AS VARCHAR)),
         (account_no IS NULL OR trim(account_no, ' ') = '') FROM erp_account AS c
  UNION ALL SELECT 'pim.product', batch_no, load_ts, md5(CAST(c AS VARCHAR)),
         (product_code IS NULL OR trim(product_code, ' ') = '') FROM pim_product AS c
  UNION ALL SELECT 'shop.order', batch_no, load_ts, md5(CAST(c AS VARCHAR)), (order_id IS NULL) FROM shop_order AS c
  UNION ALL SELECT 'shop.order_line', batch_no, load_ts, md5(CAST(c AS VARCHAR)),
         (order_id IS NULL OR line_no IS NULL) FROM shop_order_line AS c),
agg AS (
  SELECT s.source_name, s.batch_no, count(*) AS rows, count(DISTINCT s.whole) AS distinct_rows,
         sum(CASE WHEN s.blank THEN 1 ELSE 0 END) AS blank_keys,
         sum(CASE WHEN s.load_ts < l.load_ts THEN 1 ELSE 0 END) AS late_rows
  FROM src AS s LEFT JOIN log AS l ON s.source_name = l.source_name AND s.batch_no = l.batch_no
  GROUP BY s.source_name, s.batch_no)
SELECT l.source_name, l.batch_no, coalesce(a.rows, 0) AS rows, coalesce(a.distinct_rows, 0) AS distinct_rows,
       CAST(coalesce(a.blank_keys, 0) AS BIGINT) AS blank_keys, CAST(coalesce(a.late_rows, 0) AS BIGINT) AS late_rows,
       l.status = 'complete' AS usable_snapshot
FROM log AS l LEFT JOIN agg AS a ON a.source_name = l.source_name AND a.batch_no = l.batch_no

-- Order-line link in one statement: each line key's first batch, then its earliest row.
WITH staged AS (
  SELECT batch_no, CAST(order_id AS VARCHAR) AS o, CAST(line_no AS VARCHAR) AS l, product_code AS p,
         load_ts AS last_updated, src_system AS dv_source
  FROM shop_order_line
  UNION ALL SELECT 1, NULL, NULL, NULL, TIMESTAMP '1900-01-01 00:00:00', 'System'),
keyed AS (
  SELECT *,
    CASE WHEN coalesce(o, '') || '-' || coalesce(l, '') || '-' || coalesce(p, '') = '--' THEN unhex(repeat('0', 32))
         ELSE unhex(md5(coalesce(o, '') || '-' || coalesce(l, '') || '-' || coalesce(p, ''))) END AS hk_order_line,
    CASE WHEN coalesce(o, '') = '' THEN unhex(repeat('0', 32)) ELSE unhex(md5(o)) END AS hk_order,
    CASE WHEN coalesce(p, '') = '' THEN unhex(repeat('0', 32)) ELSE unhex(md5(p)) END AS hk_product
  FROM staged),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hk_order_line ORDER BY batch_no, last_updated, dv_source) AS rn
  FROM keyed)
SELECT hk_order_line, hk_order, hk_product, last_updated, dv_source FROM ranked WHERE rn = 1

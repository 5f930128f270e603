-- Every order-line row with its order, product and order-line keys.
WITH t AS (
  SELECT *,
    coalesce(CAST(order_id AS VARCHAR), '') AS o,
    coalesce(product_code, '') AS p,
    coalesce(CAST(order_id AS VARCHAR), '') || '-' || coalesce(CAST(line_no AS VARCHAR), '') || '-'
      || coalesce(product_code, '') AS ol
  FROM shop_order_line)
SELECT order_id, line_no, product_code, quantity, unit_price, discount_pct, batch_no, load_ts, src_system,
  CASE WHEN o = '' THEN unhex(repeat('0', 32)) ELSE unhex(md5(o)) END AS hk_order,
  CASE WHEN p = '' THEN unhex(repeat('0', 32)) ELSE unhex(md5(p)) END AS hk_product,
  CASE WHEN ol = '--' THEN unhex(repeat('0', 32)) ELSE unhex(md5(ol)) END AS hk_order_line
FROM t

-- The shared lineitem table staged with constant metadata and four keys, plus the ghost row.
SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax,
  l_returnflag, l_linestatus, l_shipdate, 'tpch' AS dv_source, TIMESTAMP '2024-01-01 00:00:00' AS last_updated,
  CASE WHEN l_orderkey IS NULL THEN unhex(repeat('0', 32)) ELSE unhex(md5(CAST(l_orderkey AS VARCHAR))) END AS hk_order,
  CASE WHEN l_partkey IS NULL THEN unhex(repeat('0', 32)) ELSE unhex(md5(CAST(l_partkey AS VARCHAR))) END AS hk_part,
  CASE WHEN l_suppkey IS NULL THEN unhex(repeat('0', 32)) ELSE unhex(md5(CAST(l_suppkey AS VARCHAR))) END AS hk_supplier,
  CASE WHEN coalesce(CAST(l_orderkey AS VARCHAR), '') || '-' || coalesce(CAST(l_partkey AS VARCHAR), '') || '-'
            || coalesce(CAST(l_suppkey AS VARCHAR), '') = '--' THEN unhex(repeat('0', 32))
       ELSE unhex(md5(coalesce(CAST(l_orderkey AS VARCHAR), '') || '-' || coalesce(CAST(l_partkey AS VARCHAR), '')
            || '-' || coalesce(CAST(l_suppkey AS VARCHAR), ''))) END AS hk_lineitem
FROM lineitem
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'System', TIMESTAMP '1900-01-01 00:00:00',
  unhex(repeat('0', 32)), unhex(repeat('0', 32)), unhex(repeat('0', 32)), unhex(repeat('0', 32))

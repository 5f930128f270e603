-- Integer key: the last 8 bytes of the MD5 of the natural key, unsigned big-endian.
WITH keys AS (SELECT DISTINCT cust_no FROM crm_customer),
nk AS (SELECT cust_no, CASE WHEN coalesce(cust_no, '') = '' THEN repeat('0', 32) ELSE cust_no END AS nk FROM keys)
SELECT cust_no, CAST(CAST(('0x' || substr(md5(nk), 17, 16)) AS UBIGINT) AS DECIMAL(20, 0)) AS sk_customer
FROM nk

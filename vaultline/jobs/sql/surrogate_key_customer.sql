-- Hash key of every distinct CRM customer key: MD5 of the key as delivered, zero bytes when blank.
SELECT cust_no,
       CASE WHEN coalesce(cust_no, '') = '' THEN unhex(repeat('0', 32)) ELSE unhex(md5(cust_no)) END AS hk_customer
FROM (SELECT DISTINCT cust_no FROM crm_customer) AS keys

-- Customer fingerprint keeping letter case: values trimmed of spaces, blanks as '^^'.
SELECT cust_no, batch_no, load_ts, full_name, email, segment, credit_limit, birth_date,
  unhex(md5(
    coalesce(nullif(trim(CAST(birth_date AS VARCHAR), ' '), ''), '^^') || '||' ||
    coalesce(nullif(trim(CAST(credit_limit AS VARCHAR), ' '), ''), '^^') || '||' ||
    coalesce(nullif(trim(email, ' '), ''), '^^') || '||' ||
    coalesce(nullif(trim(full_name, ' '), ''), '^^') || '||' ||
    coalesce(nullif(trim(segment, ' '), ''), '^^')
  )) AS hd_customer
FROM crm_customer

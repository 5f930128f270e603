-- Customer fingerprint: columns by name, values trimmed of spaces and upper-cased, blanks as '^^'.
SELECT cust_no, batch_no, load_ts, full_name, email, segment, credit_limit, birth_date,
  unhex(md5(
    coalesce(nullif(upper(replace(trim(CAST(birth_date AS VARCHAR), ' '), 'ß', 'ss')), ''), '^^') || '||' ||
    coalesce(nullif(upper(replace(trim(CAST(credit_limit AS VARCHAR), ' '), 'ß', 'ss')), ''), '^^') || '||' ||
    coalesce(nullif(upper(replace(trim(email, ' '), 'ß', 'ss')), ''), '^^') || '||' ||
    coalesce(nullif(upper(replace(trim(full_name, ' '), 'ß', 'ss')), ''), '^^') || '||' ||
    coalesce(nullif(upper(replace(trim(segment, ' '), 'ß', 'ss')), ''), '^^')
  )) AS hd_customer
FROM crm_customer

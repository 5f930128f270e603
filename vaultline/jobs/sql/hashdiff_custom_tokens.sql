-- Contact fingerprint: email, constant 'v2' as schema_tag, segment; ';' separator, '<null>' token.
SELECT cust_no, batch_no, email, segment,
  unhex(md5(
    coalesce(nullif(upper(replace(trim(email, ' '), 'ß', 'ss')), ''), '<null>') || ';' ||
    'V2' || ';' ||
    coalesce(nullif(upper(replace(trim(segment, ' '), 'ß', 'ss')), ''), '<null>')
  )) AS hd_contact
FROM crm_customer

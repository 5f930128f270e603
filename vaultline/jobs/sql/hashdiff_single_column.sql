-- One-column segment fingerprint: NULL when the segment is blank.
SELECT cust_no, batch_no, segment,
  unhex(md5(nullif(upper(replace(trim(segment, ' '), 'ß', 'ss')), ''))) AS hd_segment
FROM crm_customer

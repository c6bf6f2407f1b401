SELECT DISTINCT cu.er_id, l.lead_id, cu.contact_id, l.lead_ts, l.client_id,
  CAST(date_diff('day', CAST(l.lead_ts AS DATE), cu.first_invoice_date) AS INTEGER) AS days_lead_to_sale,
  l.attribution_method, l.lead_utc
FROM customers cu
JOIN form_leads_corrected l
  ON l.er_id = cu.er_id AND l.email = nullif(lower(regexp_replace(cu.email, '^\s+|\s+$', '', 'g')), '')
 AND CAST(l.lead_ts AS DATE) <= cu.first_invoice_date

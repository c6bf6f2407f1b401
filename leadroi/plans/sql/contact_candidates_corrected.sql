SELECT DISTINCT cu.er_id, l.lead_id, cu.contact_id, l.lead_ts, l.client_id,
  CAST(date_diff('day', CAST(l.lead_ts AS DATE), cu.first_invoice_date) AS INTEGER) AS days_lead_to_sale,
  'Phone' AS attribution_method, l.lead_utc
FROM customers_corrected cu
JOIN contact_phone_keys_corrected k ON k.uid = cu.uid AND k.contact_id = cu.contact_id
JOIN call_leads_corrected l ON l.er_id = cu.er_id AND l.caller = k.phone AND CAST(l.lead_ts AS DATE) <= cu.first_invoice_date
UNION ALL
SELECT DISTINCT cu.er_id, l.lead_id, cu.contact_id, l.lead_ts, l.client_id,
  CAST(date_diff('day', CAST(l.lead_ts AS DATE), cu.first_invoice_date) AS INTEGER),
  l.attribution_method, l.lead_utc
FROM customers_corrected cu
JOIN form_leads_corrected l ON l.er_id = cu.er_id AND l.email = cu.email AND CAST(l.lead_ts AS DATE) <= cu.first_invoice_date
UNION ALL
SELECT DISTINCT cu.er_id, l.lead_id, cu.contact_id, l.lead_ts, l.client_id,
  CAST(date_diff('day', CAST(l.lead_ts AS DATE), cu.first_invoice_date) AS INTEGER),
  l.attribution_method, l.lead_utc
FROM customers_corrected cu
JOIN contact_phone_keys_corrected k ON k.uid = cu.uid AND k.contact_id = cu.contact_id
JOIN form_leads_corrected l ON l.er_id = cu.er_id AND l.phone = k.phone AND CAST(l.lead_ts AS DATE) <= cu.first_invoice_date

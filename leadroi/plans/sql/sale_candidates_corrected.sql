SELECT DISTINCT s.sale_id, s.er_id, s.client_name, s.sale_date, s.revenue, l.lead_ts, l.client_id,
  CAST(date_diff('day', CAST(l.lead_ts AS DATE), s.sale_date) AS INTEGER) AS days_lead_to_sale,
  'Phone' AS attribution_method, l.lead_utc
FROM sale_phone_keys_corrected s
JOIN call_leads_corrected_collapsed l ON l.er_id = s.er_id AND l.caller = s.phone AND CAST(l.lead_ts AS DATE) <= s.sale_date
UNION ALL
SELECT DISTINCT s.sale_id, s.er_id, s.client_name, s.sale_date, s.revenue, l.lead_ts, l.client_id,
  CAST(date_diff('day', CAST(l.lead_ts AS DATE), s.sale_date) AS INTEGER), l.attribution_method, l.lead_utc
FROM sale_email_keys_corrected s
JOIN form_leads_corrected_collapsed l ON l.er_id = s.er_id AND l.email = s.email AND CAST(l.lead_ts AS DATE) <= s.sale_date
UNION ALL
SELECT DISTINCT s.sale_id, s.er_id, s.client_name, s.sale_date, s.revenue, l.lead_ts, l.client_id,
  CAST(date_diff('day', CAST(l.lead_ts AS DATE), s.sale_date) AS INTEGER), l.attribution_method, l.lead_utc
FROM sale_phone_keys_corrected s
JOIN form_leads_corrected_collapsed l ON l.er_id = s.er_id AND l.phone = s.phone AND CAST(l.lead_ts AS DATE) <= s.sale_date

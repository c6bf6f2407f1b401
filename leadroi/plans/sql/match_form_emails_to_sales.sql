SELECT DISTINCT s.sale_id, s.er_id, s.client_name, s.sale_date, s.revenue, l.lead_ts, l.client_id,
  CAST(date_diff('day', CAST(l.lead_ts AS DATE), s.sale_date) AS INTEGER) AS days_lead_to_sale,
  l.attribution_method, l.lead_utc
FROM sale_email_keys s
JOIN form_leads_collapsed l ON l.er_id = s.er_id AND l.email = s.email AND CAST(l.lead_ts AS DATE) <= s.sale_date

SELECT er_id, phone, email, attribution_method, client_id,
  timezone('Australia/Melbourne', timezone('UTC', min(lead_utc))) AS lead_ts, min(lead_utc) AS lead_utc
FROM form_leads_corrected GROUP BY er_id, phone, email, attribution_method, client_id

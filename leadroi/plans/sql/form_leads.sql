SELECT er_id, lead_id, phone, email, attribution_method, client_id,
  timezone('Australia/Melbourne', timezone('UTC', min(leadDate))) AS lead_ts, min(leadDate) AS lead_utc
FROM form_rows GROUP BY er_id, lead_id, phone, email, attribution_method, client_id

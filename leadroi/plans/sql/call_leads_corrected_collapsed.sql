SELECT er_id, caller, client_id, timezone('Australia/Melbourne', timezone('UTC', min(lead_utc))) AS lead_ts,
  min(lead_utc) AS lead_utc
FROM call_leads_corrected GROUP BY er_id, caller, client_id

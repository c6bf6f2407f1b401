SELECT er_id, caller, client_id, min(lead_ts) AS lead_ts, min(lead_utc) AS lead_utc
FROM call_leads GROUP BY er_id, caller, client_id

SELECT b.er_id, c.uid AS lead_id, c.caller, c.googleClientId AS client_id,
  timezone('Australia/Melbourne', timezone('UTC', min(c.dateStartGMT))) AS lead_ts, min(c.dateStartGMT) AS lead_utc
FROM tracked_calls c
JOIN tenant_bridge b ON b.id_kind = 'call_account' AND b.external_id = c.account
WHERE c.caller IS NOT NULL AND c.caller NOT IN ('anonymous', '')
GROUP BY b.er_id, c.uid, c.caller, c.googleClientId

SELECT b.er_id, c.uid AS lead_id,
  CASE WHEN length(ltrim(regexp_replace(c.caller, '[^0-9]', '', 'g'), '0')) = 9
        AND left(ltrim(regexp_replace(c.caller, '[^0-9]', '', 'g'), '0'), 1) IN ('2', '3', '4', '7', '8')
       THEN '61' || ltrim(regexp_replace(c.caller, '[^0-9]', '', 'g'), '0')
       ELSE regexp_replace(c.caller, '[^0-9]', '', 'g') END AS caller,
  regexp_replace(c.googleClientId, 'GA1\.[0-9]\.', '', 'g') AS client_id,
  timezone('Australia/Melbourne', timezone('UTC', min(c.dateStartGMT))) AS lead_ts, min(c.dateStartGMT) AS lead_utc
FROM tracked_calls c
JOIN tenant_bridge_corrected b ON b.id_kind = 'call_account' AND b.external_id = c.account
WHERE c.caller IS NOT NULL AND lower(c.caller) <> 'anonymous' AND regexp_matches(c.caller, '[0-9]')
GROUP BY ALL

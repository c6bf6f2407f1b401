SELECT er_id, lead_id, phone, email, attribution_method, client_id,
  timezone('Australia/Melbourne', timezone('UTC', min(leadDate))) AS lead_ts, min(leadDate) AS lead_utc
FROM (
  SELECT er_id, submissionId AS lead_id,
    CASE WHEN NOT regexp_matches(coalesce(caller, ''), '[0-9]') THEN NULL
         WHEN length(ltrim(regexp_replace(caller, '[^0-9]', '', 'g'), '0')) = 9
          AND left(ltrim(regexp_replace(caller, '[^0-9]', '', 'g'), '0'), 1) IN ('2', '3', '4', '7', '8')
         THEN '61' || ltrim(regexp_replace(caller, '[^0-9]', '', 'g'), '0')
         ELSE regexp_replace(caller, '[^0-9]', '', 'g') END AS phone,
    nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email,
    CASE WHEN formName = 'Podium' THEN 'Podium' ELSE 'Form Fill' END AS attribution_method,
    regexp_replace(googleClientId, 'GA1\.[0-9]\.', '', 'g') AS client_id,
    leadDate
  FROM web_forms
) WHERE phone IS NOT NULL OR email IS NOT NULL
GROUP BY er_id, lead_id, phone, email, attribution_method, client_id

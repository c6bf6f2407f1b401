SELECT er_id, submissionId AS lead_id,
  CASE WHEN length(ltrim(regexp_replace(caller, '[^0-9]', '', 'g'), '0')) = 9
        AND left(ltrim(regexp_replace(caller, '[^0-9]', '', 'g'), '0'), 1) IN ('2', '3', '4', '7', '8')
       THEN '61' || ltrim(regexp_replace(caller, '[^0-9]', '', 'g'), '0')
       ELSE regexp_replace(caller, '[^0-9]', '', 'g') END AS phone,
  trim(email) AS email,
  CASE WHEN formName = 'Podium' THEN 'Podium' ELSE 'Form Fill' END AS attribution_method,
  regexp_replace(googleClientId, 'GA1\.[0-9]\.', '', 'g') AS client_id,
  leadDate
FROM web_forms
WHERE regexp_matches(caller, '[0-9]')

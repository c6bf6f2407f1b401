SELECT er_id, kind, trim(entry) AS entry FROM (
  SELECT er_id, 'organisation' AS kind, unnest(string_split(coalesce(xe_id, my_id), ',')) AS entry FROM tenants
  UNION ALL SELECT er_id, 'call_account', unnest(string_split(wj_id, ',')) FROM tenants
  UNION ALL SELECT er_id, 'agency_contact', unnest(string_split(xero_contact_id, ',')) FROM tenants
) WHERE trim(entry) <> ''

SELECT DISTINCT e.er_id, e.kind AS id_kind, i.external_id
FROM tenant_entries e
JOIN (SELECT 'organisation' AS kind, external_id FROM org_ids
      UNION ALL SELECT 'call_account', external_id FROM call_ids
      UNION ALL SELECT 'agency_contact', external_id FROM agency_ids) i
  ON i.kind = e.kind AND i.external_id = e.entry
WHERE i.external_id <> ''

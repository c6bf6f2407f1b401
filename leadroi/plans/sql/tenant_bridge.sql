SELECT DISTINCT t.er_id, 'organisation' AS id_kind, i.external_id
FROM tenants t JOIN org_ids i ON contains(coalesce(t.xe_id, t.my_id), i.external_id)
UNION ALL
SELECT DISTINCT t.er_id, 'call_account', i.external_id
FROM tenants t JOIN call_ids i ON contains(t.wj_id, i.external_id)
UNION ALL
SELECT DISTINCT t.er_id, 'agency_contact', i.external_id
FROM tenants t JOIN agency_ids i ON contains(t.xero_contact_id, i.external_id)

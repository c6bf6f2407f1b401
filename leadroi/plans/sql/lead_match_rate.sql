SELECT er_id, CAST(date_trunc('month', lead_ts) AS DATE) AS month, attribution_method,
  count(*) AS n_leads, count(*) FILTER (WHERE matched) AS n_matched,
  count(*) FILTER (WHERE NOT matched AND too_late) AS n_too_late
FROM (
  SELECT l.er_id, l.lead_id, l.attribution_method, l.lead_ts,
    EXISTS (SELECT 1 FROM contact_candidates c WHERE c.er_id = l.er_id AND c.lead_id = l.lead_id
              AND c.attribution_method = l.attribution_method)
    OR EXISTS (SELECT 1 FROM sale_phone_keys s WHERE s.er_id = l.er_id AND s.phone = l.phone
                 AND s.sale_date >= CAST(l.lead_ts AS DATE))
    OR EXISTS (SELECT 1 FROM sale_email_keys s WHERE s.er_id = l.er_id AND s.email = l.email
                 AND s.sale_date >= CAST(l.lead_ts AS DATE)) AS matched,
    EXISTS (SELECT 1 FROM customers cu JOIN contact_phone_keys k ON k.uid = cu.uid AND k.contact_id = cu.contact_id
            WHERE cu.er_id = l.er_id AND k.phone = l.phone AND cu.first_invoice_date < CAST(l.lead_ts AS DATE))
    OR EXISTS (SELECT 1 FROM customers cu WHERE cu.er_id = l.er_id AND cu.email = l.email
                 AND cu.first_invoice_date < CAST(l.lead_ts AS DATE))
    OR EXISTS (SELECT 1 FROM sale_phone_keys s WHERE s.er_id = l.er_id AND s.phone = l.phone
                 AND s.sale_date < CAST(l.lead_ts AS DATE))
    OR EXISTS (SELECT 1 FROM sale_email_keys s WHERE s.er_id = l.er_id AND s.email = l.email
                 AND s.sale_date < CAST(l.lead_ts AS DATE)) AS too_late
  FROM (SELECT er_id, lead_id, 'Phone' AS attribution_method, lead_ts, caller AS phone, NULL AS email FROM call_leads
        UNION ALL
        SELECT er_id, lead_id, attribution_method, lead_ts, phone, email FROM form_leads) l
) GROUP BY ALL

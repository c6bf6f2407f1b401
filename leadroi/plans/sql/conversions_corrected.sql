SELECT f.er_id, f.client_id, f.attribution_method,
  (SELECT CAST(sum(i.TotalAmount) AS DECIMAL(38, 2))
   FROM acc_invoices i
   WHERE i.ContactID = f.contact_id
     AND i.Source IN ('Invoices', 'Credit Notes')
     AND (i.Status IS NULL OR i.Status IN ('', 'PAID', 'AUTHORISED'))
     AND i.uid IN (SELECT entry FROM tenant_entries e WHERE e.kind = 'organisation' AND e.er_id = f.er_id))
    AS revenue,
  f.lead_ts, CAST(date_trunc('month', f.lead_ts) AS DATE) AS month
FROM first_lead_per_contact_corrected f
UNION ALL
SELECT er_id, client_id, attribution_method, CAST(revenue AS DECIMAL(38, 2)), lead_ts,
  CAST(date_trunc('month', lead_ts) AS DATE)
FROM first_lead_per_sale_corrected

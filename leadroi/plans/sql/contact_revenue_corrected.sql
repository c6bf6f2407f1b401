SELECT f.er_id, f.contact_id, f.lead_id, f.lead_ts, f.client_id, f.days_lead_to_sale, f.attribution_method,
  (SELECT CAST(sum(i.TotalAmount) AS DECIMAL(38, 2))
   FROM acc_invoices i
   WHERE i.ContactID = f.contact_id
     AND i.Source IN ('Invoices', 'Credit Notes')
     AND (i.Status IS NULL OR i.Status IN ('', 'PAID', 'AUTHORISED'))
     AND i.uid IN (SELECT entry FROM tenant_entries e WHERE e.kind = 'organisation' AND e.er_id = f.er_id))
    AS revenue
FROM first_lead_per_contact f

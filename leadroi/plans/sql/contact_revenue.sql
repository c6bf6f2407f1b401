SELECT f.er_id, f.contact_id, f.lead_id, f.lead_ts, f.client_id, f.days_lead_to_sale, f.attribution_method,
  CAST(sum(i.TotalAmount) AS DECIMAL(38, 2)) AS revenue
FROM first_lead_per_contact f
JOIN tenants t ON t.er_id = f.er_id
JOIN acc_contacts c ON c.ContactID = f.contact_id AND contains(coalesce(t.xe_id, t.my_id), c.uid)
LEFT JOIN acc_invoices i ON i.ContactID = c.ContactID
  AND i.Source IN ('Invoices', 'Credit Notes') AND i.Status IN ('PAID', 'AUTHORISED', '')
GROUP BY ALL

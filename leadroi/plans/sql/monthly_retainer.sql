SELECT t.er_id, CAST(date_trunc('month', i."Date") AS DATE) AS month, CAST(sum(i.TotalAmount) AS DECIMAL(38, 2)) AS amount
FROM acc_invoices i JOIN tenants t ON contains(t.xero_contact_id, i.ContactID)
WHERE i.uid = '5f0c2a9e-0d3b-4c71-9a6e-2b8d41c7e013'
  AND i.ProductCode IN ('P-SEO01', 'P-SEO02', 'P-SEO03', 'P-NET01', 'P-NET02', 'P-NET02.1')
  AND i.Status IN ('PAID', 'AUTHORISED')
GROUP BY ALL

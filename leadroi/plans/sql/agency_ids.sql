SELECT DISTINCT ContactID AS external_id FROM acc_invoices
WHERE uid = '5f0c2a9e-0d3b-4c71-9a6e-2b8d41c7e013' AND ContactID IS NOT NULL

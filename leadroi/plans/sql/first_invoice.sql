SELECT uid, ContactID AS contact_id, min("Date") AS first_invoice_date
FROM acc_invoices
WHERE Source = 'Invoices' AND (Status IS NULL OR Status = '' OR Status IN ('PAID', 'AUTHORISED'))
GROUP BY uid, ContactID

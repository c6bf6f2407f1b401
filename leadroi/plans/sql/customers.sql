SELECT DISTINCT b.er_id, c.uid, c.ContactID AS contact_id, c.EmailAddress AS email, f.first_invoice_date
FROM acc_contacts c
JOIN tenant_bridge b ON b.id_kind = 'organisation' AND b.external_id = c.uid
JOIN first_invoice f ON f.uid = c.uid AND f.contact_id = c.ContactID

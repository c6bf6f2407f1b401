SELECT uid, phone, count(DISTINCT contact_id) AS n_contacts
FROM contact_phone_keys GROUP BY uid, phone HAVING count(DISTINCT contact_id) >= 2

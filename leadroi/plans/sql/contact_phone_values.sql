SELECT uid, ContactID, raw, regexp_replace(raw, '[^0-9]', '', 'g') AS digits
FROM (SELECT uid, ContactID,
             unnest([phone_number_default, phone_number_ddi, phone_number_mobile, phone_number_fax]) AS raw
      FROM acc_contacts)
WHERE raw IS NOT NULL AND raw <> ''

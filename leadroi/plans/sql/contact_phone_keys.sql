SELECT DISTINCT uid, ContactID AS contact_id,
  CASE WHEN regexp_full_match(raw, '[0-9]+') AND length(ltrim(raw, '0')) = 9
            AND left(ltrim(raw, '0'), 1) IN ('2', '3', '4', '7', '8')
       THEN '61' || ltrim(raw, '0') ELSE raw END AS phone
FROM contact_phone_values

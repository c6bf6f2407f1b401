SELECT DISTINCT uid, ContactID AS contact_id,
  CASE WHEN length(ltrim(digits, '0')) = 9 AND left(ltrim(digits, '0'), 1) IN ('2', '3', '4', '7', '8')
       THEN '61' || ltrim(digits, '0') ELSE digits END AS phone
FROM contact_phone_values WHERE digits <> ''

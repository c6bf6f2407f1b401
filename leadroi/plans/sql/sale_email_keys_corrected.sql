SELECT sale_id, er_id, client_name, sale_date, revenue, email FROM (
  SELECT uid AS sale_id, er_id, client_name, sale_date, revenue,
         nullif(lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')), '') AS email
  FROM (SELECT *, unnest([email, secondary_email]) AS raw FROM sheet_sales))
WHERE email IS NOT NULL

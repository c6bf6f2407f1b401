SELECT uid AS sale_id, er_id, client_name, sale_date, revenue, raw AS email
FROM (SELECT *, unnest([email, secondary_email]) AS raw FROM sheet_sales)
WHERE raw IS NOT NULL AND raw <> ''

SELECT uid AS sale_id, er_id, client_name, sale_date, revenue,
       regexp_extract(regexp_replace(raw, '\s', '', 'g'), '[0-9]+', 0) AS run
FROM (SELECT *, unnest([mobile_number, land_line, secondary_phone_number]) AS raw FROM sheet_sales)
WHERE regexp_matches(raw, '[0-9]')

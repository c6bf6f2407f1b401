SELECT sale_id, er_id, client_name, sale_date, revenue,
  CASE WHEN left(ltrim(run, '0'), 1) IN ('2', '3', '4', '7', '8') THEN '61' || ltrim(run, '0') ELSE run END AS phone
FROM sale_phone_values

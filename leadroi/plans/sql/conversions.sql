SELECT er_id, client_id, attribution_method, revenue, lead_ts, CAST(date_trunc('month', lead_ts) AS DATE) AS month
FROM contact_revenue
UNION ALL
SELECT er_id, client_id, attribution_method, CAST(revenue AS DECIMAL(38, 2)), lead_ts,
  CAST(date_trunc('month', lead_ts) AS DATE)
FROM first_lead_per_sale

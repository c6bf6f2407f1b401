SELECT er_id, sale_id, client_name, sale_date, revenue, lead_ts, client_id, days_lead_to_sale, attribution_method
FROM (SELECT *, row_number() OVER (
        PARTITION BY er_id, sale_id
        ORDER BY lead_utc, attribution_method, client_id NULLS LAST, sale_date, client_name, revenue NULLS LAST) AS rn
      FROM sale_candidates)
WHERE rn = 1

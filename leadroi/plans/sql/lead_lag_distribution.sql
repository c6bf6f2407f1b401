SELECT er_id, attribution_method, days_lead_to_sale, count(*) AS n_conversions
FROM (SELECT er_id, attribution_method, days_lead_to_sale FROM contact_revenue
      UNION ALL SELECT er_id, attribution_method, days_lead_to_sale FROM first_lead_per_sale)
GROUP BY ALL

SELECT er_id, contact_id, lead_id, lead_ts, client_id, days_lead_to_sale, attribution_method, lead_utc
FROM (SELECT *, row_number() OVER (
        PARTITION BY er_id, contact_id
        ORDER BY lead_utc, attribution_method, lead_id, client_id NULLS LAST, days_lead_to_sale) AS rn
      FROM contact_candidates)
WHERE rn = 1

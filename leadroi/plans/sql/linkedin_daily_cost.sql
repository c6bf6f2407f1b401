SELECT t.er_id,
  CAST(try_strptime(printf('%04d-%02d-%02d', b.start_year, b.start_month, b.start_day), '%Y-%m-%d') AS DATE) AS date,
  'LinkedIn' AS internal_channel, ca.name AS campaign, CAST(ca.id AS VARCHAR) AS campaign_id,
  CAST(sum(b.clicks) AS BIGINT) AS sessions_clicks, CAST(sum(c.costInLocalCurrency) AS DOUBLE) / 0.75 AS cost
FROM li_daily b
LEFT JOIN (SELECT * FROM li_daily WHERE feed = 'final') c
  ON c.pivotValue = b.pivotValue AND c.start_year = b.start_year AND c.start_month = b.start_month
 AND c.start_day = b.start_day
JOIN li_campaigns ca ON TRY_CAST(regexp_replace(b.pivotValue, '[^0-9]', '', 'g') AS DECIMAL(38, 0)) = ca.id
JOIN tenants t ON t.li_id = regexp_replace(ca.account, '[^0-9]', '', 'g')
GROUP BY ALL

SELECT t.er_id,
  CAST(try_strptime(printf('%04d-%02d-%02d', b.start_year, b.start_month, b.start_day), '%Y-%m-%d') AS DATE) AS date,
  'LinkedIn' AS internal_channel, ca.name AS campaign, CAST(ca.id AS VARCHAR) AS campaign_id,
  CAST(sum(b.clicks) AS BIGINT) AS sessions_clicks, CAST(sum(b.costInLocalCurrency) AS DOUBLE) / 0.75 AS cost
FROM (SELECT * FROM li_daily x
      WHERE x.feed = 'final' OR NOT EXISTS (
        SELECT 1 FROM li_daily f WHERE f.feed = 'final' AND f.pivotValue = x.pivotValue
          AND f.start_year = x.start_year AND f.start_month = x.start_month AND f.start_day = x.start_day)) b
JOIN li_campaigns ca ON TRY_CAST(regexp_replace(b.pivotValue, '[^0-9]', '', 'g') AS DECIMAL(38, 0)) = ca.id
JOIN tenants t ON t.li_id = regexp_replace(ca.account, '[^0-9]', '', 'g')
GROUP BY ALL

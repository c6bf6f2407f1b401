SELECT t.er_id, g.segmentsDate AS date,
  CASE g.campaignAdvertisingChannelType WHEN 'SEARCH' THEN 'Google Ads' WHEN 'DISPLAY' THEN 'Display' ELSE 'Shopping' END
    AS internal_channel,
  g.campaignName AS campaign, CAST(g.campaignId AS VARCHAR) AS campaign_id,
  CAST(sum(g.metricsClicks) AS BIGINT) AS sessions_clicks,
  CAST(sum(g.metricsCostMicros) AS DOUBLE) / 750000 AS cost
FROM gads_daily g JOIN tenants t ON t.aw_id = g.customerId
WHERE g.campaignAdvertisingChannelType IN ('SEARCH', 'DISPLAY', 'SHOPPING')
GROUP BY ALL

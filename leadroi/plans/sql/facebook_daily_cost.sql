SELECT g.er_id, g.date, 'Facebook Ads' AS internal_channel, g.campaign, g.campaign_id,
  c.clicks AS sessions_clicks, CAST(s.spend AS DOUBLE) / 0.75 AS cost
FROM (SELECT DISTINCT er_id, date, campaign, campaign_id FROM facebook_rows) g
LEFT JOIN (
  SELECT er_id, date, campaign, campaign_id, clicks FROM (
    SELECT *, row_number() OVER (PARTITION BY er_id, date, campaign, campaign_id ORDER BY n DESC, clicks) AS rn
    FROM (SELECT er_id, date, campaign, campaign_id, clicks, count(*) AS n
          FROM facebook_rows WHERE clicks IS NOT NULL GROUP BY er_id, date, campaign, campaign_id, clicks))
  WHERE rn = 1) c USING (er_id, date, campaign, campaign_id)
LEFT JOIN (
  SELECT er_id, date, campaign, campaign_id, spend FROM (
    SELECT *, row_number() OVER (PARTITION BY er_id, date, campaign, campaign_id ORDER BY n DESC, spend) AS rn
    FROM (SELECT er_id, date, campaign, campaign_id, spend, count(*) AS n
          FROM facebook_rows WHERE spend IS NOT NULL GROUP BY er_id, date, campaign, campaign_id, spend))
  WHERE rn = 1) s USING (er_id, date, campaign, campaign_id)

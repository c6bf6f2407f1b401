SELECT f.ex_account_id, f.campaign_id, f.date_start, f.feed, f.clicks, f.spend, c.clicks AS clicks_mode,
  s.spend AS spend_mode
FROM fb_daily f
LEFT JOIN (
  SELECT ex_account_id, campaign_id, date_start, clicks FROM (
    SELECT *, row_number() OVER (PARTITION BY ex_account_id, campaign_id, date_start ORDER BY n DESC, clicks) AS rn
    FROM (SELECT ex_account_id, campaign_id, date_start, clicks, count(*) AS n FROM fb_daily
          WHERE clicks IS NOT NULL GROUP BY ex_account_id, campaign_id, date_start, clicks))
  WHERE rn = 1) c USING (ex_account_id, campaign_id, date_start)
LEFT JOIN (
  SELECT ex_account_id, campaign_id, date_start, spend FROM (
    SELECT *, row_number() OVER (PARTITION BY ex_account_id, campaign_id, date_start ORDER BY n DESC, spend) AS rn
    FROM (SELECT ex_account_id, campaign_id, date_start, spend, count(*) AS n FROM fb_daily
          WHERE spend IS NOT NULL GROUP BY ex_account_id, campaign_id, date_start, spend))
  WHERE rn = 1) s USING (ex_account_id, campaign_id, date_start)
WHERE f.clicks IS DISTINCT FROM c.clicks OR f.spend IS DISTINCT FROM s.spend

SELECT 'google' AS platform, f.segmentsDate AS date, count(*) AS n_keys,
  CAST(sum(f.c) AS BIGINT) AS clicks_final, CAST(sum(w.c) AS BIGINT) AS clicks_window,
  count(*) FILTER (WHERE f.c IS DISTINCT FROM w.c) AS n_restated
FROM (SELECT customerId, campaignId, segmentsDate, sum(metricsClicks) AS c FROM gads_daily WHERE feed = 'final'
      GROUP BY ALL) f
JOIN (SELECT customerId, campaignId, segmentsDate, sum(metricsClicks) AS c FROM gads_daily WHERE feed = 'window'
      GROUP BY ALL) w USING (customerId, campaignId, segmentsDate)
GROUP BY f.segmentsDate
UNION ALL
SELECT 'linkedin', CAST(try_strptime(printf('%04d-%02d-%02d', f.start_year, f.start_month, f.start_day), '%Y-%m-%d')
    AS DATE), count(*), CAST(sum(f.c) AS BIGINT), CAST(sum(w.c) AS BIGINT),
  count(*) FILTER (WHERE f.c IS DISTINCT FROM w.c)
FROM (SELECT pivotValue, start_year, start_month, start_day, sum(clicks) AS c FROM li_daily WHERE feed = 'final'
      GROUP BY ALL) f
JOIN (SELECT pivotValue, start_year, start_month, start_day, sum(clicks) AS c FROM li_daily WHERE feed = 'window'
      GROUP BY ALL) w USING (pivotValue, start_year, start_month, start_day)
GROUP BY 2

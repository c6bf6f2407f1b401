SELECT * FROM gads_daily WHERE feed = 'final'
UNION ALL
SELECT * FROM gads_daily w WHERE feed <> 'final' AND NOT EXISTS (
  SELECT 1 FROM gads_daily f WHERE f.feed = 'final' AND f.customerId = w.customerId AND f.campaignId = w.campaignId
    AND f.segmentsDate = w.segmentsDate)

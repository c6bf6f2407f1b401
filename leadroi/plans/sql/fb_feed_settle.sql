SELECT * FROM fb_daily WHERE feed = 'final'
UNION ALL
SELECT * FROM fb_daily w WHERE feed <> 'final' AND NOT EXISTS (
  SELECT 1 FROM fb_daily f WHERE f.feed = 'final' AND f.ex_account_id = w.ex_account_id
    AND f.campaign_id = w.campaign_id AND f.date_start = w.date_start)

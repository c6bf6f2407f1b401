SELECT * FROM li_daily WHERE feed = 'final'
UNION ALL
SELECT * FROM li_daily w WHERE feed <> 'final' AND NOT EXISTS (
  SELECT 1 FROM li_daily f WHERE f.feed = 'final' AND f.pivotValue = w.pivotValue AND f.start_year = w.start_year
    AND f.start_month = w.start_month AND f.start_day = w.start_day)

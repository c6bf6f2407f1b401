SELECT t.er_id, f.date_start AS date, f.campaign_name AS campaign, CAST(f.campaign_id AS VARCHAR) AS campaign_id,
  f.clicks, f.spend
FROM fb_daily f JOIN tenants t ON t.fa_ppc_id = replace(f.ex_account_id, 'act_', '')

SELECT DISTINCT uid AS external_id FROM acc_contacts WHERE uid IS NOT NULL

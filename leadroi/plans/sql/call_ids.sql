SELECT DISTINCT account AS external_id FROM tracked_calls WHERE account IS NOT NULL

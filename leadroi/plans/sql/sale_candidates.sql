SELECT * FROM match_calls_to_sales
UNION ALL SELECT * FROM match_form_emails_to_sales
UNION ALL SELECT * FROM match_form_phones_to_sales

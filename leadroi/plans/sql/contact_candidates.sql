SELECT * FROM match_calls_to_contacts
UNION ALL SELECT * FROM match_form_emails_to_contacts
UNION ALL SELECT * FROM match_form_phones_to_contacts

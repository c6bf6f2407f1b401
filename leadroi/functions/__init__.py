"""Column expressions: phone keys, email and client-id clean-up, channel rules, time."""

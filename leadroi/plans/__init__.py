"""Plans: the report's operators wired together, the named queries and the writing jobs."""

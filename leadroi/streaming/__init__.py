"""Structured Streaming versions of the lead, last-touch, cost and conversion tables."""

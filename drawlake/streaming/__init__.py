"""Structured Streaming versions of the campaign's loads and running totals."""

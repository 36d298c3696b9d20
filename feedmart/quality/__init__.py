"""Data quality checks on stored tables, and audits of dropped, deduplicated and stale data."""

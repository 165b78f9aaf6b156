"""Reusable DataFrame operators: ranking, grouping, lookups, joins."""

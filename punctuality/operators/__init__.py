"""Reusable DataFrame transformations: activity, top-k, joins, graphs."""

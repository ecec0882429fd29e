"""Reusable DataFrame operators: aggregation, ranking, joins and global line numbering."""

"""Operators that prepare training text: filters, scans, near-duplicate
groups, trained text models, archives and sequence packing."""

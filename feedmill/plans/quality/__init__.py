"""Data quality reports on provider feeds: volumes, faults, keys and types."""

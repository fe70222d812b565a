"""The football club feed: validation rules, field mappings, typed records and input tables."""

"""Field conversions and mappings, applied to whole tables."""

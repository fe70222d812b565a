"""Current and historical club tables, maintained from a feed with late-arriving and duplicate records."""

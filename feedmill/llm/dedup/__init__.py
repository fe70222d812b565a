"""Find and remove exact duplicates, near duplicates and repeated passages."""

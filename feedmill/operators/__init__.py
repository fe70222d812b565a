"""Generic DataFrame operators for any nested feed or table, with no club-specific logic."""

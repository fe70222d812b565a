"""Validation of lines, records and players."""

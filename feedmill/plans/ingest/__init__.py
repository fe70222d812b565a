"""Ingest delivered files and records into club, player and dead-letter outputs."""

"""Encode text to token ids, decode them, and store them in random-access files."""

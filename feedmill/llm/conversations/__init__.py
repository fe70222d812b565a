"""Detect and repair structural errors in chat conversations."""

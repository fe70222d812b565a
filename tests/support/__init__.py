"""Shared test utilities: synthetic input data and pure-Python reference implementations of the jobs."""

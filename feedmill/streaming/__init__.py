"""Structured Streaming jobs. They use Spark's transactional file sink, so restarts do not produce duplicate rows."""

"""Dead-letter jobs: log parsing, root cause analysis and record recovery."""

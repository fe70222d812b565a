"""Reading and writing: input tables, line-delimited feeds, CSV, shared working folders and atomic publication."""

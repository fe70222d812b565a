"""Jobs that validate, reload, join and share the outputs of previous runs."""

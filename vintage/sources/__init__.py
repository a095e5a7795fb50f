"""Table readers with fixed schemas, logs that arrive as files, stored tables and generators."""

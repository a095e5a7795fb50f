"""Join, version and disorder operators built from DataFrame operations."""

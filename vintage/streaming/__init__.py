"""Streaming joins, conversion streams, merges and load tests."""

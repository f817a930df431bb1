"""Incremental updates to stored tables without a full rebuild."""

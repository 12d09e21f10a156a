"""Readers and writers for feeds, snapshot files, the history and result tables."""

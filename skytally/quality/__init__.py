"""Data quality checks for the completeness and reliability of the feed and the stored history."""

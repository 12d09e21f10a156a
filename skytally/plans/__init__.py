"""Batch jobs that build and maintain the history and publish the monthly answers."""

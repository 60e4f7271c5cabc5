"""Batch jobs that read stored data and write their results."""

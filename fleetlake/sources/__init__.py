"""Readers and writers for the lake, the summary table and other stored tables."""

"""Structured Streaming jobs. All jobs process late data and resume from their checkpoints."""

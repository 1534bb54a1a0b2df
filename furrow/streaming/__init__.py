"""Structured Streaming jobs. All keep late rows and restart from their checkpoints without data loss or duplicates."""

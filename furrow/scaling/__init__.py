"""Utilities for computing exact results efficiently on large tables with skewed keys."""

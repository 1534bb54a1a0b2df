"""Idempotent writers. Retrying after a failure does not lose or duplicate rows, assuming no concurrent writers."""

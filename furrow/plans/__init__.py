"""Batch jobs: ingest, transform, validate and publish, the pipeline that chains them, and later corrections."""

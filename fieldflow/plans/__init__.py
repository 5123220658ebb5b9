"""Composed jobs: ingest, store reads, catalog, maintenance and analytics."""

"""Incremental jobs: streaming ingest, report refresh, donation totals and batch merges."""

"""Readers and validating ingest jobs for the observation feed, requests and CSV uploads."""

"""Ingestion tracking for published source data, load status and object store contents."""

"""Idempotent jobs that move data between the layers of the data lake."""

"""Data quality metrics, alerts and audits."""

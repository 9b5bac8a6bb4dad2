"""A Spark lakehouse for periodic snapshots of short-stay rental data."""

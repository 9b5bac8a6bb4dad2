"""Change tracking for properties, hosts, reviews and calendars across snapshots."""

"""Market reports on supply, hosts, prices, calendars and reviews."""

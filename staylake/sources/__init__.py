"""Input readers and table writers."""

"""Column expressions. All of them run inside the JVM and none fails on bad input."""

"""The silver layer: raw strings parsed into typed, validated rows, deduplicated by key."""

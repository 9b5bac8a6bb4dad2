"""Analytics models built on the star schema, and the data tests that validate them."""

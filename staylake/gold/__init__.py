"""The gold layer: listing prices and the star schema."""

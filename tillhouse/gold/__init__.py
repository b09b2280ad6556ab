"""Gold layer: the star schema consumed by reports and models."""

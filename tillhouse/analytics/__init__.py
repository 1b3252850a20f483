"""Additional store, product, customer and basket analytics."""

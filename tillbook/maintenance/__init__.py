"""Keep order, customer and aggregate tables current as new data, corrections and updates arrive."""

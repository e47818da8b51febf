"""Column-level helpers: portable seeded randomness, rounding, quantiles and
small statistical distributions used on model summaries."""

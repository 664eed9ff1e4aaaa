"""Storage layer: shared paths, scratch space and atomically published tables."""

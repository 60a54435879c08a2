"""Storage layer: scratch space, published versions and versioned tables."""

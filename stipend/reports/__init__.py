"""Reports over the municipality, person and payment tables."""

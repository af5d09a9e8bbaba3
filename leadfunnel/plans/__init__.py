"""The lead-scoring study as jobs over the source tables."""

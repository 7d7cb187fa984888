"""Column functions for geometries, text and geometry serialization formats."""

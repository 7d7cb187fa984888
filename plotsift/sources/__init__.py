"""Readers and writers for input tables, databases, GIS files and the result store."""

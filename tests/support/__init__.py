"""Test helpers: hand-built tables and a brute-force reference implementation that runs no Spark jobs."""

"""Utilities that keep results exact and partitions balanced when data is skewed by pool, token or trader."""

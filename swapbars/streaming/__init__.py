"""Structured Streaming jobs that keep swaps, bars and price boards up to date as logs arrive."""

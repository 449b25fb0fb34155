"""Data sources and sinks: input tables, stores, CSV files and the JSON-RPC node."""

"""Storage layer: sinks, tables with upsert support, and scratch space for intermediate results."""

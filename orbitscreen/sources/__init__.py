"""Data sources and sinks: input tables, landing zone files and the warehouse."""

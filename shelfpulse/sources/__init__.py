"""Data sources and sinks: input tables, stored tables and customer feeds."""

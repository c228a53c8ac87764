"""Data sources and sinks: files, tables, databases, topics and remote services."""

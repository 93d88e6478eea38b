"""I/O layer: declared schemas, files, databases and persisted tables."""

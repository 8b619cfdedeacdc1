"""Data sources and sinks: schemas, readers and writers."""

"""Table sources and sinks: declared schemas, readers, catalog helpers."""

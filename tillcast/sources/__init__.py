"""I/O layer: declared schemas, the table catalog, CSV files, scratch storage and upserts."""

"""Table readers with declared schemas, and file sources and sinks."""

"""Table schemas, readers, ingest jobs and staging sinks."""

"""Data sources and sinks: input tables, landed files, the archive, the ingest log and job outputs."""

"""Ingestion of landed files into the archive, with auditing and monitoring."""

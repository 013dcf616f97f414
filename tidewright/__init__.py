"""Tidewright: an archive and analytics library for gridded sea-surface currents, built on PySpark."""

__version__ = "0.1.0"

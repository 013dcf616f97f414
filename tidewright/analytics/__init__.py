"""Archive-wide analytics: coverage, data quality, time-series statistics and spatial structure."""

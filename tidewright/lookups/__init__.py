"""Batch lookups for tables of point, series, area and map requests."""

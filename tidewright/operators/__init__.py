"""Distributed building blocks: deduplication, salted joins, the tile index, nearest and box joins, advection."""

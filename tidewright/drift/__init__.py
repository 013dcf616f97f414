"""Drift simulation: tracks of floating objects advected by the archived currents, and products derived from them."""

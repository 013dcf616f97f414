"""Drifting buoy data, used as ground truth to validate the archived currents and predicted drift tracks."""

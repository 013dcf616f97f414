"""Models trained on the archive: tides, forecasts, downscaling, regimes, modes and outage reconstruction."""

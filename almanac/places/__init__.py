"""Location reference data: the administrative hierarchy, the forecast grid and the station list."""

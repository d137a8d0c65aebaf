"""Spatial clustering, sampling and zoning of geocoded lots."""

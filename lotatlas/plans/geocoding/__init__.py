"""Archived geocoder responses and the coordinates derived from them."""

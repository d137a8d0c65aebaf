"""Map display data and search."""

"""Jobs and queries for provinces, catalog scans and merging records into lots."""

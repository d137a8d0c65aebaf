"""Jobs and queries for worklists, detail documents and detail runs with a geocoding budget."""

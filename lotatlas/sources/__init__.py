"""Data sources and sinks: table definitions, JSON responses, HTML pages, the store and snapshots."""

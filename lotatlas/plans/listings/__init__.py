"""Site crawl processing: link extraction, listing ingestion and reconciliation with the catalog."""

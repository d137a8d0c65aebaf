"""Store-wide jobs: full ingestion, exports, schema upgrades and health reports."""

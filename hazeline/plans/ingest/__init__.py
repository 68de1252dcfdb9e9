"""Jobs that ingest readings into the store and export them from it."""

"""Jobs that ingest source data into stored tables and keep those tables up to date."""

"""End-to-end report pipelines: the daily run and a resumable multi-date backfill."""

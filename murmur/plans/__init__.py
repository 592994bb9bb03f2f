"""End-to-end jobs: ingest, backfill, scoring, relay and table maintenance."""

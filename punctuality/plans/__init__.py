"""End-to-end jobs: ranking, reports, ingest, coverage, data quality, network."""

"""Multi-step jobs: ingest, staging round trip, delivery merge, dashboard, SQL views."""

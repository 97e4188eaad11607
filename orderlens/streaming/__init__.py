"""Structured Streaming jobs: clean orders, keep a delivery KPI and load item
facts as raw files arrive."""

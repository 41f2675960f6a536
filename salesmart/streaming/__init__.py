"""Structured Streaming jobs: bronze append, silver dedup, KPI upkeep, file pickup."""

"""A retail sales warehouse on Spark: ingestion, enrichment, deduplicated loads and analytics."""

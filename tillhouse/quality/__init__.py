"""Data quality checks for the feed, the CSV files and the master data."""

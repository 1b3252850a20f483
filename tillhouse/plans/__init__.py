"""Batch jobs that write to the warehouse: staging, fact loads, corrections and exports."""

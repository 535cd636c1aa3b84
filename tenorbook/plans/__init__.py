"""Batch jobs that write to the warehouse. Each job is safe to rerun."""

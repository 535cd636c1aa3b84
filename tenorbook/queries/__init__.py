"""Predefined queries. Each takes a SparkSession and an extracts folder and returns a DataFrame.

Queries that run a job use their own temporary warehouse in the shared scratch space and
return the job's output. The source extracts are never modified.
"""

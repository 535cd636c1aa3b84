"""Data sources and sinks: extracts, the landing folder and the warehouse."""

"""Daily sources-and-uses-of-funds reporting for a bank's deposit and loan books, on Spark."""

__version__ = "0.1.0"

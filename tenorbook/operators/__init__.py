"""Reporting logic, implemented as DataFrame transformations."""

"""Readers for the lookup tables, the population tables and file listings."""

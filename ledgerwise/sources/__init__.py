"""Declared schemas, loading and writing of the bank tables."""

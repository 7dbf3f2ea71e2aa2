"""Retail-banking analytics on Spark: reports, anomaly detection, integrity
checks, loads and batch transfer settlement over a bank's tables."""

from ledgerwise.sources.loader import Bank, load_bank

__all__ = ["Bank", "load_bank"]

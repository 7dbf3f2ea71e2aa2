"""Structured Streaming versions of the ledger and transfer jobs."""

"""Reusable distributed operators the bank jobs are built from."""

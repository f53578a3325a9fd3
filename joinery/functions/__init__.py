"""Shared column expressions and keyed metrics."""

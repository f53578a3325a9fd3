"""Typed table scans, the snapshot sink and the insert-dump loader."""

"""Scans and sinks: linkage tables, result files, the watchlist sheet and the registry."""

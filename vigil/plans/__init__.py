"""End-to-end flows: export, load, lookup, reports, watchlist."""

"""Person-level health-event surveillance on Spark.

The package turns linked health records into alert result files, loads those
files incrementally into a registry of persons, identifiers and events,
answers identifier lookups in batch or as a stream, checks watchlists, reports
lookup positivity and audits registry rules and signed request logs.  Every
job is a DataFrame plan; nothing passes whole through the driver.
"""

__all__ = ["schemas", "session"]

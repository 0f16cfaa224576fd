"""Stored counters take each delta once."""

from datetime import date, datetime, timezone

from vigil.plans.reports import CounterStore, merge_once

KEY = "endpoint string, event_type string, method string, day date, calls bigint, positives bigint"
DAY = date(2026, 5, 4)
NOON = datetime(2026, 5, 5, 12, tzinfo=timezone.utc)


def totals(store):
    return {r["endpoint"]: (r["calls"], r["positives"]) for r in store.counters.collect()}


def test_a_delta_counts_once_and_another_one_adds(spark, tmp_path):
    start = spark.createDataFrame([("a", "v", "n_a", DAY, 5, 1, NOON)], KEY + ", updated_at timestamp")
    delta = spark.createDataFrame([("a", "v", "n_a", DAY, 2, 1), ("b", "v", "n_a", DAY, 3, 0)], KEY)
    store = CounterStore.starting_from(start)
    for turn, (name, expected) in enumerate(
        [("monday", {"a": (7, 2), "b": (3, 0)}), ("monday", {"a": (7, 2), "b": (3, 0)}), ("tuesday", {"a": (9, 3), "b": (6, 0)})]
    ):
        store = merge_once(store, delta, name, NOON).write(f"{tmp_path}/{turn}")
        assert totals(store) == expected

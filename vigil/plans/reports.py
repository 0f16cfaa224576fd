"""Positivity reports over counters refreshed with newly answered requests."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.metrics import (
    lookup_daily_metrics, merge_daily_metrics, method_distribution, positivity_monthly,
    positivity_overall, upgrade_legacy_metrics,
)
from vigil.schemas import VIOLENCE


@dataclass
class PositivityReport:
    counters: DataFrame
    overall: DataFrame
    by_method: DataFrame
    monthly: DataFrame


@dataclass
class CounterStore:
    """Daily counters and the ids of the deltas that are in them."""

    counters: DataFrame
    merged: DataFrame

    @classmethod
    def starting_from(cls, counters: DataFrame) -> CounterStore:
        return cls(counters, counters.sparkSession.createDataFrame([], "delta_id string"))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> CounterStore:
        return cls(spark.read.parquet(f"{folder}/daily_metrics"), spark.read.parquet(f"{folder}/merged_deltas"))

    def write(self, folder: str) -> CounterStore:
        """Write both to a new folder and read them back."""
        self.counters.write.parquet(f"{folder}/daily_metrics")
        self.merged.write.parquet(f"{folder}/merged_deltas")
        return self.read(self.counters.sparkSession, folder)


def merge_once(store: CounterStore, delta: DataFrame, delta_id: str, as_of: datetime) -> CounterStore:
    """Add a delta to the counters, unless a delta of this id is in them already."""
    if not store.merged.where(F.col("delta_id") == delta_id).isEmpty():
        return store
    own = delta.sparkSession.createDataFrame([(delta_id,)], "delta_id string")
    return CounterStore(merge_daily_metrics(store.counters, delta, as_of), store.merged.union(own))


def refreshed_counters(stored: DataFrame, answers: DataFrame, as_of: datetime, zone: str = "UTC") -> DataFrame:
    """Stored counters (legacy rows upgraded) plus the day's answered requests."""
    return merge_daily_metrics(upgrade_legacy_metrics(stored), lookup_daily_metrics(answers, zone), as_of)


def positivity_report(counters: DataFrame, event_type: str = VIOLENCE, since: date = date(2026, 3, 9)) -> PositivityReport:
    return PositivityReport(
        counters=counters,
        overall=positivity_overall(counters, event_type, since),
        by_method=method_distribution(counters, event_type, since),
        monthly=positivity_monthly(counters, event_type, since),
    )

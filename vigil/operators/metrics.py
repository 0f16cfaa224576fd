"""Daily lookup counters and the positivity reports over them.

Counters are additive: a key ``(endpoint, event_type, method, day)`` holds
calls and positives, and merging is a union followed by a sum, so partial
aggregation does most of the work before any shuffle.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.dates import local_date
from vigil.functions.numbers import percent_2dp
from vigil.schemas import NO_METHOD, VIOLENCE

METRIC_KEY = ("endpoint", "event_type", "method", "day")
COUNTED_STATUSES = ("positive", "negative", "conflict")


def lookup_daily_metrics(answers: DataFrame, zone: str = "UTC") -> DataFrame:
    """Calls and positives per key from answered (not invalid) requests."""
    counted = answers.filter(F.col("status").isin(*COUNTED_STATUSES))
    positive = F.col("status") == "positive"
    return counted.groupBy(
        "endpoint", "event_type",
        F.when(positive, F.col("method")).otherwise(F.lit(NO_METHOD)).alias("method"),
        local_date(F.col("requested_at"), zone).alias("day"),
    ).agg(F.count("*").alias("calls"), F.count_if(positive).alias("positives"))


def upgrade_legacy_metrics(metrics: DataFrame) -> DataFrame:
    """Missing methods become ``n_a``; rows sharing the key are added up."""
    return metrics.withColumn("method", F.coalesce(F.col("method"), F.lit(NO_METHOD))).groupBy(
        *METRIC_KEY
    ).agg(
        F.sum("calls").cast("bigint").alias("calls"),
        F.sum("positives").cast("bigint").alias("positives"),
        F.max("updated_at").alias("updated_at"),
    )


def merge_daily_metrics(existing: DataFrame, delta: DataFrame, as_of: datetime) -> DataFrame:
    """Existing counters plus a delta; keys in the delta are stamped ``as_of``."""
    old = existing.select(*METRIC_KEY, "calls", "positives", "updated_at", F.lit(False).alias("_delta"))
    new = delta.select(
        *METRIC_KEY, "calls", "positives",
        F.lit(None).cast("timestamp").alias("updated_at"), F.lit(True).alias("_delta"),
    )
    return old.unionByName(new).groupBy(*METRIC_KEY).agg(
        F.sum("calls").cast("bigint").alias("calls"),
        F.sum("positives").cast("bigint").alias("positives"),
        F.when(F.max("_delta"), F.lit(as_of).cast("timestamp")).otherwise(F.max("updated_at")).alias("updated_at"),
    )


def _report_rows(metrics: DataFrame, event_type: str, since: date) -> DataFrame:
    return metrics.filter((F.col("event_type") == event_type) & (F.col("day") >= F.lit(since)))


def positivity_overall(metrics: DataFrame, event_type: str = VIOLENCE, since: date = date(2026, 3, 9)) -> DataFrame:
    rows = _report_rows(metrics, event_type, since)
    out = rows.agg(
        F.sum("calls").cast("bigint").alias("total_calls"),
        F.sum("positives").cast("bigint").alias("total_positives"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("active_days"),
    )
    return out.select(
        "total_calls", "total_positives",
        percent_2dp(F.col("total_positives"), F.col("total_calls")).alias("positivity_pct"),
        "first_day", "last_day", "active_days",
    )


def positivity_monthly(metrics: DataFrame, event_type: str = VIOLENCE, since: date = date(2026, 3, 9)) -> DataFrame:
    rows = _report_rows(metrics, event_type, since)
    monthly = rows.groupBy(F.date_format(F.col("day"), "yyyy-MM").alias("month")).agg(
        F.sum("calls").cast("bigint").alias("total_calls"),
        F.sum("positives").cast("bigint").alias("positives"),
    )
    return monthly.select(
        "month", "total_calls", "positives",
        percent_2dp(F.col("positives"), F.col("total_calls")).alias("positivity_pct"),
    ).orderBy("month")


def method_distribution(metrics: DataFrame, event_type: str = VIOLENCE, since: date = date(2026, 3, 9)) -> DataFrame:
    """Per method, calls and positives with their shares of the totals.

    The grouping leaves one row per method, so the totals window over the
    whole result runs on a handful of rows.
    """
    rows = _report_rows(metrics, event_type, since)
    per = rows.groupBy("method").agg(
        F.sum("calls").cast("bigint").alias("calls"),
        F.sum("positives").cast("bigint").alias("positives"),
    )
    everything = Window.partitionBy()
    return per.select(
        "method", "calls", "positives",
        percent_2dp(F.col("calls"), F.sum("calls").over(everything)).alias("pct_of_calls"),
        percent_2dp(F.col("positives"), F.sum("positives").over(everything)).alias("pct_of_positives"),
    ).orderBy(F.col("calls").desc())


def positivity_levels(metrics: DataFrame, event_type: str = VIOLENCE, since: date = date(2026, 3, 9)) -> DataFrame:
    """Calls and positivity for every combination of endpoint, method and month, and for all totals of these.

    ``level`` names the columns that a row is about, joined by ``+``; the others
    are NULL there.  The row for everything has the level ``all``.
    """
    parts = ("endpoint", "method", "month")
    rows = _report_rows(metrics, event_type, since).select(
        "endpoint", F.coalesce("method", F.lit(NO_METHOD)).alias("method"),
        F.date_format("day", "yyyy-MM").alias("month"), "calls", "positives",
    )
    named = F.concat_ws("+", *(F.when(F.grouping(part) == 0, part) for part in parts))
    totals = rows.cube(*parts).agg(
        named.alias("level"), F.sum("calls").cast("bigint").alias("calls"), F.sum("positives").cast("bigint").alias("positives")
    )
    # Without any counter the cube still gives its total row, of NULLs.
    return totals.where("calls is not null").select(
        F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *parts, "calls", "positives",
        percent_2dp(F.col("positives"), F.col("calls")).alias("positivity_pct"),
    )

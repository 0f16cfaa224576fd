"""Continuous authentication audit of the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators.request_auth import AuthPolicy, verdict


def start_request_audit(requests: DataFrame, out: str, checkpoint: str, policy: AuthPolicy, available_now: bool = True):
    """Start the audit: one verdict per request id, written exactly once.

    Repeated deliveries are dropped by streaming deduplication on
    ``request_id``, whose state lives in the checkpoint; the Parquet sink
    commits each batch with it, so a restart neither loses nor repeats rows.
    """
    audited = requests.dropDuplicates(["request_id"]).select(
        "request_id", verdict(policy).alias("v")
    ).select("request_id", "v.passed", "v.http_status", "v.detail")
    writer = audited.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(out)


def run_request_audit(spark: SparkSession, requests: DataFrame, root: str, policy: AuthPolicy) -> DataFrame:
    """Process everything available, then return all verdicts written so far."""
    query = start_request_audit(requests, f"{root}/verdicts", f"{root}/_checkpoint", policy)
    query.awaitTermination()
    return spark.read.parquet(f"{root}/verdicts")

"""Continuous lookups and the running daily counters fed by their answers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.lookup import answer_requests, lookup_requests, parse_lookup_rows
from vigil.functions.dates import local_date
from vigil.operators.metrics import COUNTED_STATUSES, METRIC_KEY
from vigil.operators.request_auth import AuthPolicy, verdict
from vigil.schemas import NO_METHOD, VIOLENCE
from vigil.sources.registry import Registry


def start_lookup(
    requests: DataFrame,
    registry: Callable[[], Registry],
    out: str,
    checkpoint: str,
    policy: AuthPolicy,
    event_types=(VIOLENCE,),
    available_now: bool = True,
):
    """Answer lookup requests batch by batch against the registry as it stands.

    Lookup rows are deduplicated on ``request_id`` in checkpointed state, so
    a request delivered twice, or replayed after a restart, is answered
    once.  Each batch is written to its own ``batch=<id>`` folder with
    overwrite, so a replayed batch replaces its own output.
    """
    distinct = lookup_requests(requests)

    def answer(batch: DataFrame, batch_id: int) -> None:
        current = registry()
        # A micro-batch is small next to the registry: parse it once, keep it,
        # and cut the registry to the batch's pairs and persons.
        parsed = parse_lookup_rows(batch.filter(verdict(policy)["passed"])).persist()
        try:
            answers = answer_requests(parsed, current.identifiers, current.events, event_types, cut_registry=True)
            answers.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        finally:
            parsed.unpersist()

    writer = distinct.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


ANSWER_SCHEMA = (
    "request_id bigint, requested_at timestamp, endpoint string, event_type string, status string, "
    "related boolean, method string, event_date string, source_system string, source_record_id string"
)


def read_answers(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ANSWER_SCHEMA).option("recursiveFileLookup", "true").parquet(out)


def start_daily_metrics(spark: SparkSession, answers_dir: str, out: str, checkpoint: str,
                        zone: str = "UTC", available_now: bool = True):
    """Running totals per counter key from the answers as they are written.

    A separate query from the lookups, so a counter failure never touches
    an answer.  Each request counts once, on the day it was received.  Keys are few (endpoints x methods x days), so the complete
    totals are rewritten each batch; state and progress live in the
    checkpoint, so a restart counts nothing twice.
    """
    answers = (
        spark.readStream.schema(ANSWER_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(answers_dir)
    )
    positive = F.col("status") == "positive"
    # A replayed lookup batch rewrites its answers under new file names;
    # deduplicating on the request keeps them from counting twice.
    totals = answers.dropDuplicates(["request_id"]).filter(F.col("status").isin(*COUNTED_STATUSES)).groupBy(
        "endpoint", "event_type",
        F.when(positive, F.col("method")).otherwise(F.lit(NO_METHOD)).alias("method"),
        local_date(F.col("requested_at"), zone).alias("day"),
    ).agg(F.count("*").alias("calls"), F.count_if(positive).alias("positives"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(*METRIC_KEY, "calls", "positives").write.mode("overwrite").parquet(out)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_lookup(spark: SparkSession, requests: DataFrame, registry: Callable[[], Registry], root: str,
               policy: AuthPolicy) -> DataFrame:
    query = start_lookup(requests, registry, f"{root}/answers", f"{root}/_checkpoint_answers", policy)
    query.awaitTermination()
    return read_answers(spark, f"{root}/answers")


def run_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    query = start_daily_metrics(spark, f"{root}/answers", f"{root}/totals", f"{root}/_checkpoint_totals")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/totals")



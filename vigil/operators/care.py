"""What care persons received before their first violence notification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.sizing import bounded_broadcast
from vigil.session import work_dir

#: Source systems that record care, as opposed to notifications of violence and deaths.
CARE_SOURCES = ("esus_aps", "sih", "sinan_iexo")


def care_before_notification(cohort: DataFrame, source_records: DataFrame, notifications: DataFrame) -> DataFrame:
    """Per notified person and kind of care, the distinct days of it before the first notification, in order.

    Days are made distinct first, so a person's row never outgrows the calendar.
    """
    first = notifications.groupBy("person_id").agg(F.min("event_date").alias("first_at"))
    care = source_records.where(F.col("source").isin(*CARE_SOURCES)).select("record_id", "source")
    return (
        cohort.select("record_id", "person_id", "event_date").join(first, "person_id").where("event_date < first_at")
        .join(care, "record_id")
        .select("person_id", "source", "event_date").distinct()
        .groupBy("person_id", "source").agg(F.array_sort(F.collect_list("event_date")).alias("days"))
    )


def care_paths(care: DataFrame, notified: int, least_share: float = 0.01, least_persons: int = 5) -> DataFrame:
    """Sequences of care, each on a later day than the one before, that many of the ``notified`` persons went through.

    Paths grow by one step at a time.  For each person and path only the earliest
    day on which the path can be complete matters, and a path that too few
    persons have is dropped, since no longer one can have more.  Each length is
    stored in the session's shared folder.
    """
    spark = care.sparkSession
    folder = work_dir(spark, "care-paths")
    care.write.parquet(f"{folder}/care")
    care = spark.read.schema(care.schema).parquet(f"{folder}/care")
    frequent = (F.col("persons") >= least_persons) & (F.col("persons") >= F.lit(least_share) * notified)
    reached = care.select("person_id", F.lit("").alias("path"), F.lit(None).cast("date").alias("at")).distinct()
    steps, found = 0, None
    while True:
        steps += 1
        later = F.filter("days", lambda day: F.col("at").isNull() | (day > F.col("at")))
        grown = reached.join(care, "person_id").select(
            "person_id", F.concat_ws(">", F.nullif("path", F.lit("")), "source").alias("path"), F.get(later, F.lit(0)).alias("at")
        ).where("at is not null")
        grown.write.parquet(f"{folder}/grown-{steps}")
        grown = spark.read.schema(grown.schema).parquet(f"{folder}/grown-{steps}")
        counts = grown.groupBy("path").agg(F.count("*").alias("persons")).where(frequent)
        counts = counts.select("path", F.lit(steps).alias("steps"), "persons", (F.col("persons") / notified).alias("share"))
        found = counts if found is None else found.unionByName(counts)
        if counts.isEmpty():
            return found
        reached = grown.join(bounded_broadcast(counts.select("path")), "path", "left_semi")

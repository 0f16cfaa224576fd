"""How API clients use the lookup: bursts of requests, and how many persons they reach."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.dates import utc_date
from vigil.functions.sizing import bounded_broadcast
from vigil.operators.lookup import identifier_alert_index, request_pairs
from vigil.schemas import VIOLENCE
from vigil.sources.registry import Registry

#: Registers of a person sketch, as a power of two: counts are off by 0.8% typically and by 4% in one of a million.
SKETCH_SIZE = 14
PERIODS = ("day", "week", "month")


def client_digest(api_key: Column | str = "api_key") -> Column:
    """The name of an API client in reports; its key is a credential and stays out of them."""
    return F.sha2(F.col(api_key).cast("binary") if isinstance(api_key, str) else api_key.cast("binary"), 256)


def matched_lookups(
    requests: DataFrame, parsed: DataFrame, registry: Registry, event_type: str = VIOLENCE, max_ids: int = 10
) -> DataFrame:
    """Each valid lookup with its client, the registered persons it matches and whether it was answered positive.

    ``requests`` are the authorised lookups, once each, and ``parsed`` their parsed bodies.
    """
    index = identifier_alert_index(registry.identifiers, registry.events, event_type)
    matched = (
        request_pairs(parsed, (event_type,), max_ids).where("valid")
        .join(index.select("id_type", "id_value", "person_id", "related"), ["id_type", "id_value"], "left")
        .groupBy("request_id")
        .agg(F.collect_set("person_id").alias("person_ids"), F.max("related").alias("related"))
    )
    positive = (F.size("person_ids") == 1) & F.coalesce("related", F.lit(False))
    clients = requests.select("request_id", "received_at", client_digest().alias("client"))
    return clients.join(matched, "request_id").select(
        "request_id", "client", "received_at", "person_ids", positive.alias("positive")
    )


def _number_sessions(lookups: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``started_at``, the first moment of the session that each lookup belongs to.

    A few clients send most requests, so each hour of a client is ordered on its
    own.  A table of these hours then tells how sessions go on over the full hour.
    """
    hour = Window.partitionBy("client", "hour")
    in_order = hour.orderBy("received_at", "request_id")
    rows = lookups.withColumn("hour", F.floor(F.unix_seconds("received_at") / 3600))
    breaks = F.col("received_at") - F.lag("received_at").over(in_order) >= F.lit(gap)
    rows = rows.withColumn("_breaks", breaks).withColumn(
        "_start", F.max(F.when(F.col("_breaks"), F.col("received_at"))).over(in_order)
    )
    hours = rows.groupBy("client", "hour").agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.max("_start").alias("broken")
    )
    client = Window.partitionBy("client").orderBy("hour")
    since = F.col("first") - F.lag("last").over(client)
    hours = hours.withColumn("_opens", F.when(since.isNull() | (since >= F.lit(gap)), F.col("first")))
    earlier = F.last(F.coalesce("broken", "_opens"), ignorenulls=True).over(client.rowsBetween(Window.unboundedPreceding, -1))
    opening = hours.select("client", "hour", F.coalesce("_opens", earlier).alias("_opening"))
    return rows.join(bounded_broadcast(opening), ["client", "hour"]).withColumn(
        "started_at", F.coalesce("_start", "_opening")
    )


def client_sessions(lookups: DataFrame, gap: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Each client's lookups in sessions that end when none follows within less than ``gap``.

    ``lookups`` are those of :func:`matched_lookups`.  A session has no greatest length.
    """
    session = ["client", "started_at"]
    numbered = _number_sessions(lookups, gap)
    counts = numbered.groupBy(*session).agg(
        F.max("received_at").alias("ended_at"), F.count("*").alias("lookups"), F.count_if("positive").alias("positives")
    )
    persons = (
        numbered.select(*session, F.explode("person_ids").alias("person_id")).distinct()
        .groupBy(*session).agg(F.count("*").alias("persons"))
    )
    return counts.join(persons, session, "left").select(
        *session, "ended_at", "lookups", F.coalesce("persons", F.lit(0)).alias("persons"), "positives"
    )


def daily_reach(lookups: DataFrame) -> DataFrame:
    """Per client and UTC day, the lookups and a sketch of the persons they matched.

    A sketch counts distinct persons, can be merged with others and holds no ids,
    so these summaries may be kept after the request log is deleted.
    """
    days = lookups.withColumn("day", utc_date(F.col("received_at")))
    counts = days.groupBy("client", "day").agg(F.count("*").alias("lookups"))
    persons = days.select("client", "day", F.explode("person_ids").alias("person_id")).groupBy("client", "day").agg(
        F.hll_sketch_agg("person_id", F.lit(SKETCH_SIZE)).alias("persons")
    )
    return counts.join(persons, ["client", "day"], "left")


def client_reach(summaries: DataFrame, periods=PERIODS) -> DataFrame:
    """Lookups and distinct persons per client and day, week from Monday, or month, from :func:`daily_reach` alone."""
    starts = F.array(*(
        F.struct(F.lit(period).alias("period"), F.trunc("day", period).alias("period_start"))
        if period != "day" else F.struct(F.lit(period).alias("period"), F.col("day").alias("period_start"))
        for period in periods
    ))
    spread = summaries.select("client", "lookups", "persons", F.inline(starts))
    return spread.groupBy("client", "period", "period_start").agg(
        F.sum("lookups").alias("lookups"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("persons")), F.lit(0)).cast("double").alias("persons"),
    )

"""Persons and identifiers that do not fit together: shared, mistyped, or merged by mistake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.components import connected_components
from vigil.functions.sizing import bounded_broadcast
from vigil.functions.text import normalize_id_value
from vigil.operators.lookup import eligible_alerts, identifier_alert_index, resolve_identifiers, validate_requests
from vigil.operators.staging import filter_loadable_rows
from vigil.schemas import DIGIT_ID_TYPES
from vigil.session import work_dir
from vigil.sources.registry import Registry

PAIR = ["id_type", "id_value"]


def known_holdings(rows: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Who holds which identifier, by the registry or by any result row; distinct, without empty values."""
    kind = F.col("tipo_identificador")
    waiting = filter_loadable_rows(rows).select(
        F.col("id_pessoa").alias("person_id"), kind.alias("id_type"),
        normalize_id_value(kind, F.col("valor_identificador")).alias("id_value"),
    )
    return identifiers.select("person_id", *PAIR).unionByName(waiting).where("id_value != ''").distinct()


def duplicate_person_groups(holdings: DataFrame, events: DataFrame) -> DataFrame:
    """Persons connected by shared identifiers, directly or through others; one row for each person.

    Of the persons who hold an identifier, each is linked to the one with the
    lowest id only, which connects them all.  The identifiers that persons share
    are stored first: a join of stored rows can be split where one identifier is
    held by very many persons.
    """
    spark = holdings.sparkSession
    folder = work_dir(spark, "shared-identifiers")
    lowest = holdings.groupBy(*PAIR).agg(F.min("person_id").alias("lowest"), F.max("person_id").alias("highest"))
    lowest.where("lowest < highest").drop("highest").write.parquet(folder)
    links = holdings.join(spark.read.parquet(folder), PAIR).where("person_id != lowest")
    members = connected_components(links.select(F.col("person_id").alias("a"), F.col("lowest").alias("b")))
    sizes = members.groupBy("component").agg(F.count("*").alias("group_size"))
    alerted = eligible_alerts(events).select(F.col("person_id").alias("node"), F.lit(True).alias("alerted")).distinct()
    return (
        members.join(bounded_broadcast(sizes), "component")
        .join(alerted, "node", "left")
        .select(
            F.col("node").alias("person_id"), F.col("component").alias("group_id"), "group_size",
            F.coalesce("alerted", F.lit(False)).alias("has_alert"),
        )
    )


def one_error_apart(one: Column, other: Column) -> Column:
    """Whether a character replaced, left out or added, or two neighbours swapped, turns one text into the other."""
    length = F.char_length(one)
    swapped = F.exists(
        F.when(length > 1, F.sequence(F.lit(1), length - 1)).otherwise(F.array().cast("array<int>")),
        lambda k: F.concat(
            F.substring(one, F.lit(1), k - 1), F.substring(one, k + 1, F.lit(1)),
            F.substring(one, k, F.lit(1)), F.substring(one, k + 2, length),
        ) == other,
    )
    return (F.levenshtein(one, other, 1) == 1) | ((one != other) & (length == F.char_length(other)) & swapped)


def _one_left_out(values: DataFrame, name: str) -> DataFrame:
    """Each value with a hash of itself and of what is left without each of its characters."""
    value = F.col(name)
    length = F.char_length(value)
    shorter = F.transform(
        F.sequence(F.lit(0), length),
        lambda k: F.when(k == 0, F.xxhash64(value)).otherwise(
            F.xxhash64(F.concat(F.substring(value, F.lit(1), k - 1), F.substring(value, k + 1, length)))
        ),
    )
    return values.select("id_type", name, F.explode(F.array_distinct(shorter)).alias("_part"))


def near_miss_lookups(parsed: DataFrame, registry: Registry, id_types=DIGIT_ID_TYPES) -> DataFrame:
    """Valid lookups that match nobody, with each registered identifier one typing error away from a typed one.

    Two values one error apart agree once a character, or none, is left out of
    each, so they meet in a join by equality.  Each distinct typed value is looked
    up once, however often it was sent.
    """
    valid = validate_requests(parsed).where("valid")
    nobody = resolve_identifiers(valid, registry.identifiers).where(F.size("person_ids") == 0)
    typed = (
        valid.join(nobody.select("request_id"), "request_id", "left_semi")
        .select("request_id", F.explode("identifiers").alias("pair"))
        .select("request_id", "pair.id_type", F.col("pair.id_value").alias("typed_value"))
        .where(F.col("id_type").isin(*id_types) & (F.col("typed_value") != ""))
        .distinct()
    )
    known = identifier_alert_index(registry.identifiers, registry.events).where(F.col("id_type").isin(*id_types)).select(
        "id_type", F.col("id_value").alias("registered_value"), "related"
    )
    # A value that is longer than every registered one by two characters or more has no near miss.
    longest = registry.identifiers.agg(F.max(F.char_length("id_value"))).first()[0] or 0
    asked = typed.where(F.char_length("typed_value") <= longest + 1).select("id_type", "typed_value").distinct()
    near = (
        _one_left_out(asked, "typed_value")
        .join(_one_left_out(known.select("id_type", "registered_value"), "registered_value"), ["id_type", "_part"])
        .select("id_type", "typed_value", "registered_value").distinct()
        .where(one_error_apart(F.col("typed_value"), F.col("registered_value")))
    )
    alerts = known.groupBy("id_type", "registered_value").agg(F.max("related").alias("has_alert"))
    return typed.join(near.join(alerts, ["id_type", "registered_value"]), ["id_type", "typed_value"]).select(
        "request_id", "id_type", "typed_value", "registered_value", "has_alert"
    )


def _documents(cohort: DataFrame, source_records: DataFrame) -> DataFrame:
    """Each identifier on a cohort record, named together with the person it was linked to."""
    kinds = F.explode(F.array(*(
        F.struct(F.lit(kind).alias("id_type"), normalize_id_value(F.lit(kind), F.col(kind)).alias("id_value"))
        for kind in DIGIT_ID_TYPES
    )))
    found = source_records.select("record_id", kinds.alias("pair")).select("record_id", "pair.*").where("id_value != ''")
    return cohort.select("record_id", "person_id").join(found, "record_id").distinct().withColumn(
        "document", F.concat_ws(" ", "person_id", *PAIR)
    )


def overmerged_persons(
    cohort: DataFrame, source_records: DataFrame, evidence_records: DataFrame, alerted: DataFrame
) -> DataFrame:
    """Persons whose records fall into groups that share no identifier, two or more of them with a taxpayer number.

    People may hold several health cards but only one taxpayer number, so such a
    person is really several people.  ``evidence_records`` are the records that
    give evidence of violence and ``alerted`` the persons an export discloses; an
    alert is unsupported for a group that has no evidence of its own.  Records are
    linked to the first of their own documents, so a person with very many records
    is split like any other rows.
    """
    spark = cohort.sparkSession
    folder = work_dir(spark, "documents")
    _documents(cohort, source_records).write.parquet(f"{folder}/all")
    documents = spark.read.parquet(f"{folder}/all")
    firsts = documents.groupBy("record_id", "person_id").agg(F.min("document").alias("first"))
    firsts.write.parquet(f"{folder}/first")
    firsts = spark.read.parquet(f"{folder}/first")
    links = documents.join(firsts, ["record_id", "person_id"]).where("document != first").select(
        F.col("document").alias("a"), F.col("first").alias("b")
    )
    parts = connected_components(links)

    def in_part(rows: DataFrame, document: str) -> DataFrame:
        """``part`` names the group of a document; one that no record links to another is a group of its own."""
        named = parts.select(F.col("node").alias(document), "component")
        return rows.join(named, document, "left").withColumn("part", F.coalesce("component", document))

    numbers = in_part(documents.where("id_type = 'cpf'").select("person_id", "document", "id_value").distinct(), "document")
    groups = numbers.groupBy("person_id", "part").agg(F.min("id_value").alias("group_id"))
    several = groups.groupBy("person_id").agg(F.count("*").alias("n")).where("n > 1").select("person_id")
    evidence = evidence_records.select("record_id", F.lit(True).alias("evidence")).distinct()
    records = in_part(firsts, "first").join(evidence, "record_id", "left").groupBy("part").agg(
        F.count("*").alias("records"), F.coalesce(F.max("evidence"), F.lit(False)).alias("has_evidence")
    )
    disclosed = alerted.select("person_id", F.lit(True).alias("disclosed")).distinct()
    return (
        groups.join(several, "person_id", "left_semi").join(records, "part").join(disclosed, "person_id", "left")
        .select(
            "person_id", "group_id", "records", "has_evidence",
            (~F.col("has_evidence") & F.coalesce("disclosed", F.lit(False))).alias("unsupported_alert"),
        )
    )

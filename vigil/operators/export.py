"""From linked health records to alert results.

The cohort is filtered first so every later join reads only its records.
Three evidence branches (violence notifications, the explicit semantic
model on primary care, the probable-violence classifier) are unioned, one
latest row is kept per person and method, and each is paired with the
person's identifiers for persons seen at the listed facilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.dates import utc_date
from vigil.functions.sizing import bounded_broadcast
from vigil.functions.text import ascii_trim_or_null, must_long
from vigil.schemas import (
    CLASSIFIER, CNS_SOURCE_ORDER, NOTIFICATION, NOTIFICATION_SYSTEM, PRIMARY_CARE_SYSTEM,
    SEMANTIC, VIOLENCE,
)
from vigil.sources.tables import Linkage

# Label method types that carry each model's hits, spelled exactly.
SEMANTIC_LABEL = "Padrão semântico"
CLASSIFIER_LABEL = "Classificação"


@dataclass(frozen=True)
class CohortParams:
    since: date = date(2025, 1, 1)
    min_age: int = 18
    sex: str = "F"


@dataclass(frozen=True)
class ExportParams:
    cohort: CohortParams = CohortParams()
    facility_codes: tuple[int, ...] = (22187, 28665, 9384324)
    # 'filter' keeps visitors only with a true flag; 'flag' keeps everyone
    # and sets the flag to whether the person is a visitor.
    gate: str = "filter"


EVIDENCE_COLUMNS = ("person_id", "event_type", "method", "event_date", "source_system", "source_record_id")


def select_cohort(records: DataFrame, people: DataFrame, params: CohortParams = CohortParams()) -> DataFrame:
    """Records on or after ``since`` (UTC) with age >= ``min_age`` of persons of ``sex``."""
    start = datetime(params.since.year, params.since.month, params.since.day, tzinfo=timezone.utc)
    kept = records.filter(
        (F.col("recorded_at") >= F.lit(start))
        & (F.col("age") >= params.min_age)
        & F.col("person_id").isNotNull()
    )
    persons = people.filter(F.col("sex") == params.sex).select("person_id")
    return kept.join(persons, "person_id", "left_semi").select(
        "record_id", "person_id", "facility_id", utc_date(F.col("recorded_at")).alias("event_date")
    )


def facility_visitors(cohort: DataFrame, facilities: DataFrame, codes=(22187, 28665, 9384324)) -> DataFrame:
    """Distinct cohort persons with a record at a facility carrying one of ``codes``."""
    listed = bounded_broadcast(
        facilities.filter(F.col("facility_code").isin(*codes)).select("facility_id").distinct()
    )
    return cohort.join(listed, "facility_id", "left_semi").select("person_id").distinct()


def _evidence(df: DataFrame, method: str, system: Column, record: Column) -> DataFrame:
    return df.select(
        "person_id",
        F.lit(VIOLENCE).alias("event_type"),
        F.lit(method).alias("method"),
        "event_date",
        system.cast("string").alias("source_system"),
        record.cast("bigint").alias("source_record_id"),
    )


def notification_evidence(cohort: DataFrame, source_records: DataFrame) -> DataFrame:
    """One notification event per violence-notification row of a cohort record."""
    notes = source_records.filter(F.col("source") == "sinan_viol").select("record_id", "notification_no")
    joined = cohort.join(notes, "record_id")
    return _evidence(
        joined, NOTIFICATION, F.lit(NOTIFICATION_SYSTEM),
        must_long(F.col("notification_no"), "notification number"),
    )


def _labels(label_kinds: DataFrame, method_type: str) -> DataFrame:
    return bounded_broadcast(
        label_kinds.filter((F.col("method_type") == method_type) & F.col("violence_type").isNotNull())
        .select("label_id")
    )


def semantic_evidence(
    cohort: DataFrame, source_records: DataFrame, record_labels: DataFrame, label_kinds: DataFrame
) -> DataFrame:
    """Primary-care cohort records labelled by the explicit semantic pattern model."""
    visits = source_records.filter(F.col("source") == "esus_aps").select("record_id", "visit_id")
    hits = record_labels.join(_labels(label_kinds, SEMANTIC_LABEL), "label_id").select("record_id")
    joined = cohort.join(visits, "record_id").join(hits, "record_id")
    return _evidence(joined, SEMANTIC, F.lit(PRIMARY_CARE_SYSTEM), F.col("visit_id"))


def classifier_evidence(cohort: DataFrame, record_labels: DataFrame, label_kinds: DataFrame) -> DataFrame:
    """Cohort records of any source labelled by the probable-violence classifier."""
    hits = record_labels.join(_labels(label_kinds, CLASSIFIER_LABEL), "label_id").select("record_id")
    joined = cohort.join(hits, "record_id")
    return _evidence(joined, CLASSIFIER, F.lit(None), F.lit(None))


def evidence_records(
    cohort: DataFrame, source_records: DataFrame, record_labels: DataFrame, label_kinds: DataFrame
) -> DataFrame:
    """Distinct cohort records that give evidence of any of the three kinds."""
    notified = source_records.where("source = 'sinan_viol'").select("record_id")
    care = source_records.where("source = 'esus_aps'").select("record_id")
    semantic = record_labels.join(_labels(label_kinds, SEMANTIC_LABEL), "label_id").select("record_id")
    classified = record_labels.join(_labels(label_kinds, CLASSIFIER_LABEL), "label_id").select("record_id")
    found = notified.unionByName(semantic.join(care, "record_id", "left_semi")).unionByName(classified)
    return cohort.select("record_id").join(found, "record_id", "left_semi")


def union_evidence(*branches: DataFrame) -> DataFrame:
    """All evidence branches as one multiset."""
    out = branches[0].select(*EVIDENCE_COLUMNS)
    for branch in branches[1:]:
        out = out.unionByName(branch.select(*EVIDENCE_COLUMNS))
    return out


def latest_evidence(evidence: DataFrame) -> DataFrame:
    """Per person and method, the latest row, then the highest record number (NULL last).

    A top-1 window: Spark trims each group to one row before the shuffle,
    so a person with very many records costs no more than one row per task.
    """
    order = Window.partitionBy("person_id", "method").orderBy(
        F.col("event_date").desc(), F.col("source_record_id").desc_nulls_last()
    )
    return (
        evidence.withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") == 1)
        .select(*EVIDENCE_COLUMNS)
    )


def extract_cpf(cohort: DataFrame, source_records: DataFrame) -> DataFrame:
    """Distinct trimmed taxpayer numbers per person from primary-care records."""
    docs = source_records.filter(F.col("source") == "esus_aps").select(
        "record_id", ascii_trim_or_null(F.col("cpf")).alias("id_value")
    ).filter(F.col("id_value").isNotNull())
    return (
        cohort.select("record_id", "person_id")
        .join(docs, "record_id")
        .select("person_id", F.lit("cpf").alias("id_type"), "id_value")
        .distinct()
    )


def coalesce_cns(cohort: DataFrame, source_records: DataFrame) -> DataFrame:
    """Per record the first card number present in source order, trimmed after choosing.

    A blank card counts as present and hides later sources; it then gives
    nothing once trimmed.  The card is chosen per record before the join
    (combined within each task first), and the join reuses that
    partitioning, so a record's repeated source rows never reach it.
    """
    rank = F.array_position(F.array(*[F.lit(s) for s in CNS_SOURCE_ORDER]), F.col("source"))
    cards = (
        source_records.filter(F.col("cns").isNotNull() & (rank > 0))
        .select("record_id", rank.alias("_rank"), "cns")
        .groupBy("record_id")
        .agg(F.min_by("cns", "_rank").alias("cns"))
    )
    first = cohort.select("record_id", "person_id").join(cards, "record_id")
    return (
        first.select("person_id", F.lit("cns").alias("id_type"), ascii_trim_or_null(F.col("cns")).alias("id_value"))
        .filter(F.col("id_value").isNotNull())
        .distinct()
    )


def union_identifiers(cpf: DataFrame, cns: DataFrame) -> DataFrame:
    """Both kinds in one relation; each is distinct already, and no row is of both."""
    cols = ("person_id", "id_type", "id_value")
    return cpf.select(*cols).unionByName(cns.select(*cols))


ASSEMBLED_COLUMNS = (
    "person_id", "event_type", "method", "event_date", "id_type", "id_value",
    "source_system", "source_record_id", "raises_alert",
)


def assemble_results(latest: DataFrame, identifiers: DataFrame, visitors: DataFrame, gate: str = "filter") -> DataFrame:
    """Each latest evidence row with each identifier of the same person.

    ``gate='filter'`` keeps facility visitors only (flag true); ``'flag'``
    keeps everyone and flags whether the person is a visitor.  Evidence is unique
    per person and method and identifiers are distinct, so the pairs are too.
    """
    if gate == "filter":
        gated = latest.join(visitors.select("person_id"), "person_id", "left_semi").withColumn(
            "raises_alert", F.lit(True)
        )
    elif gate == "flag":
        gated = latest.join(
            visitors.select("person_id", F.lit(True).alias("_visitor")), "person_id", "left"
        ).withColumn("raises_alert", F.coalesce(F.col("_visitor"), F.lit(False)))
    else:
        raise ValueError(f"unknown gate {gate!r}")
    return gated.join(identifiers, "person_id").select(*ASSEMBLED_COLUMNS)


def assemble_alerts(linkage: Linkage, params: ExportParams, cohort: DataFrame) -> DataFrame:
    """The export's rows for a cohort: all evidence, identifiers and visitors brought together."""
    evidence = union_evidence(
        notification_evidence(cohort, linkage.source_records),
        semantic_evidence(cohort, linkage.source_records, linkage.record_labels, linkage.label_kinds),
        classifier_evidence(cohort, linkage.record_labels, linkage.label_kinds),
    )
    identifiers = union_identifiers(
        extract_cpf(cohort, linkage.source_records), coalesce_cns(cohort, linkage.source_records)
    )
    visitors = facility_visitors(cohort, linkage.facilities, params.facility_codes)
    return assemble_results(latest_evidence(evidence), identifiers, visitors, params.gate)


@dataclass(frozen=True)
class CanaryRow:
    """A fixed alert row appended to every export to check the whole chain."""

    person_id: int
    id_value: str
    method: str
    source_system: str | None = None
    source_record_id: int | None = None
    id_type: str = "cpf"
    event_type: str = VIOLENCE


def append_canary_rows(results: DataFrame, canaries: list[CanaryRow], as_of: date) -> DataFrame:
    """Append the canary rows, dated ``as_of``, bypassing every filter."""
    spark = results.sparkSession
    rows = [
        (c.person_id, c.event_type, c.method, as_of, c.id_type, c.id_value,
         c.source_system, c.source_record_id, True)
        for c in canaries
    ]
    extra = spark.createDataFrame(
        rows,
        "person_id bigint, event_type string, method string, event_date date, id_type string, "
        "id_value string, source_system string, source_record_id bigint, raises_alert boolean",
    )
    return results.select(*ASSEMBLED_COLUMNS).unionByName(extra.select(*ASSEMBLED_COLUMNS))


def to_interchange(results: DataFrame) -> DataFrame:
    """Rename assembled rows to the interchange column names."""
    return results.select(
        F.col("person_id").alias("id_pessoa"),
        F.col("event_type").alias("tipo_evento"),
        F.col("method").alias("metodo_identificacao"),
        F.col("event_date").alias("data_identificacao"),
        F.col("id_type").alias("tipo_identificador"),
        F.col("id_value").alias("valor_identificador"),
        F.col("source_system").alias("banco_origem_identificacao"),
        F.col("source_record_id").alias("id_registro_identificacao"),
        F.col("raises_alert").alias("gera_alerta"),
    )


def export_alerts(linkage: Linkage, params: ExportParams = ExportParams(),
                  canaries: list[CanaryRow] | None = None, as_of: date | None = None,
                  cohort: DataFrame | None = None) -> DataFrame:
    """The whole export as one lazy plan, in interchange column names.

    ``cohort`` may be given precomputed (for instance persisted, so the six
    branches that read it do not each rescan the linkage records).
    """
    if cohort is None:
        cohort = select_cohort(linkage.records, linkage.people, params.cohort)
    results = assemble_alerts(linkage, params, cohort)
    if canaries:
        results = append_canary_rows(results, canaries, as_of or date.today())
    return to_interchange(results)

"""Cleaning and typing of alert result rows before they load.

Each rule is a whole-table select of built-in column expressions; rows
never leave the JVM.  Result rows carry ``file_name`` and, once ranked,
``batch_seq``: the file's 1-based position in ascending path order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.sizing import bounded_broadcast
from vigil.functions.text import collapse_whitespace, iso_date, normalize_id_value, null_junk
from vigil.schemas import DIGIT_ID_TYPES, METHODS, SOURCE_SYSTEMS

STAGED_COLUMNS = (
    "batch_seq", "file_name", "person_id", "event_type", "method", "event_date",
    "id_type", "id_value", "source_system", "source_record_id", "raises_alert", "reject_reason",
)


def file_order(rows: DataFrame, max_files: int = 1_000_000) -> DataFrame:
    """``(file_name, batch_seq)``: each file's rank in ascending name order.

    The distinct names are computed by Spark; only the names (one per file,
    like a file listing) come back to be ranked, so later joins see a small
    local relation.  Beyond ``max_files`` names the rank stays distributed.
    """
    names = rows.select("file_name").distinct()
    listed = [r["file_name"] for r in names.limit(max_files + 1).collect()]
    if len(listed) <= max_files:
        ranked = [(name, seq) for seq, name in enumerate(sorted(listed), start=1)]
        return rows.sparkSession.createDataFrame(ranked, "file_name string, batch_seq int")
    return names.withColumn("batch_seq", F.dense_rank().over(Window.orderBy("file_name")).cast("int"))


def with_batch_seq(rows: DataFrame) -> DataFrame:
    """Add ``batch_seq`` unless the rows already carry it."""
    if "batch_seq" in rows.columns:
        return rows
    return rows.join(bounded_broadcast(file_order(rows)), "file_name")


def filter_loadable_rows(rows: DataFrame, id_types=DIGIT_ID_TYPES) -> DataFrame:
    """Rows with a person and an identifier type of exactly one of ``id_types``."""
    return rows.filter(F.col("id_pessoa").isNotNull() & F.col("tipo_identificador").isin(*id_types))


def normalize_identifiers(rows: DataFrame, digit_types=DIGIT_ID_TYPES) -> DataFrame:
    return rows.select(
        "file_name",
        F.col("tipo_identificador").alias("id_type"),
        normalize_id_value(F.col("tipo_identificador"), F.col("valor_identificador"), digit_types).alias("id_value"),
    )


def normalize_event_dates(rows: DataFrame) -> DataFrame:
    parsed = iso_date(F.col("data_identificacao"))
    return rows.select(
        "file_name",
        F.col("data_identificacao").alias("raw"),
        parsed.alias("event_date"),
        parsed.isNotNull().alias("valid"),
    )


def null_junk_strings(rows: DataFrame) -> DataFrame:
    return rows.select(
        "file_name",
        null_junk(F.col("banco_origem_identificacao")).alias("source_system"),
        null_junk(F.col("id_registro_identificacao")).alias("source_record_id"),
    )


def clean_source_system(col) -> "F.Column":
    """Junk to NULL, inner white space collapsed, then only the allowed names."""
    cleaned = collapse_whitespace(null_junk(col))
    return F.when(cleaned.isin(*SOURCE_SYSTEMS), cleaned)


def normalize_source_system(rows: DataFrame) -> DataFrame:
    return rows.select(
        "file_name",
        F.col("banco_origem_identificacao").alias("raw"),
        clean_source_system(F.col("banco_origem_identificacao")).alias("source_system"),
    )


def _provenance():
    system = clean_source_system(F.col("banco_origem_identificacao"))
    record = null_junk(F.col("id_registro_identificacao"))
    both = system.isNotNull() & record.isNotNull()
    return F.when(both, system).alias("source_system"), F.when(both, record).alias("source_record_id")


def normalize_provenance(rows: DataFrame) -> DataFrame:
    return rows.select("file_name", *_provenance())


def stage_results(rows: DataFrame, digit_types=DIGIT_ID_TYPES) -> DataFrame:
    """Typed staged rows of the loadable rows, with the first reason a row fails.

    ``reject_reason`` is NULL for good rows, else the first of ``event_type``
    (NULL), ``method`` (outside the enum), ``event_date`` (unreadable) and
    ``raises_alert`` (NULL).  One rejected row makes its whole file bad.
    """
    seq = with_batch_seq(rows)
    loadable = filter_loadable_rows(seq, digit_types)
    event_date = iso_date(F.col("data_identificacao"))
    reason = (
        F.when(F.col("tipo_evento").isNull(), F.lit("event_type"))
        .when(~F.coalesce(F.col("metodo_identificacao").isin(*METHODS), F.lit(False)), F.lit("method"))
        .when(event_date.isNull(), F.lit("event_date"))
        .when(F.col("gera_alerta").isNull(), F.lit("raises_alert"))
    )
    system, record = _provenance()
    return loadable.select(
        F.col("batch_seq").cast("int").alias("batch_seq"),
        "file_name",
        F.col("id_pessoa").cast("bigint").alias("person_id"),
        F.col("tipo_evento").alias("event_type"),
        F.col("metodo_identificacao").alias("method"),
        event_date.alias("event_date"),
        F.col("tipo_identificador").alias("id_type"),
        normalize_id_value(F.col("tipo_identificador"), F.col("valor_identificador"), digit_types).alias("id_value"),
        system,
        record,
        F.col("gera_alerta").alias("raises_alert"),
        reason.alias("reject_reason"),
    )

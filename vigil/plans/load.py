"""Load alert result files into the registry, file by file in path order.

The whole load is one pass over the staged rows: ``batch_seq`` orders the
files, and each delta keeps what the earliest file brings.  Only file-level
facts reach the driver (which files are bad, the first conflicting file).

Modes:

- ``stop``: a file with a rejected row is bad; files before the first bad
  file load, it and all later files load nothing.
- ``strict``: as ``stop``, and a file with an identifier conflict is bad too.
- ``quarantine``: bad files are set aside with their rejected rows; every
  other file loads, and ``batch_seq`` still counts all files.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.sizing import bounded_broadcast
from vigil.operators.loading import (
    conflict_report, conflict_sample, identifier_conflicts, load_summary, new_events, new_identifiers, new_persons,
)
from vigil.operators.staging import file_order, stage_results
from vigil.schemas import RESULT_COLUMNS, RESULT_FILE_SCHEMA
from vigil.sources.registry import Registry

MODES = ("stop", "strict", "quarantine")


@dataclass(frozen=True)
class LoadFailure:
    batch_seq: int
    file_name: str
    reason: str


@dataclass
class LoadOutcome:
    """Deltas and reports of one load; all DataFrames are lazy plans."""

    staged: DataFrame
    files: DataFrame
    loaded_rows: DataFrame
    counted_rows: DataFrame
    persons: DataFrame
    identifiers: DataFrame
    events: DataFrame
    conflicts: DataFrame
    conflict_sample: DataFrame
    bad_files: DataFrame
    quarantine: DataFrame | None
    failure: LoadFailure | None
    failure_conflicts: DataFrame | None
    registry: Registry

    @property
    def loaded_files(self) -> DataFrame:
        return self.files.filter("loaded")

    def summary(self, persons=None, identifiers=None, events=None) -> DataFrame:
        """``load_summary`` rows; pass read-back deltas to count what was written."""
        return load_summary(
            self.counted_rows, self.loaded_rows,
            persons if persons is not None else self.persons,
            identifiers if identifiers is not None else self.identifiers,
            events if events is not None else self.events,
            self.loaded_files,
        )

    def conflict_report(self) -> DataFrame:
        """Distinct conflicts of the loaded files with the file on each side."""
        return conflict_report(self.loaded_rows, self.registry, self.identifiers, self.loaded_files)

    def release(self) -> None:
        """Drop the cached staged rows once everything of this load is written."""
        self.staged.unpersist()

    def failure_report(self) -> DataFrame:
        """The file that stopped the load and why; no row if none did."""
        f = self.failure
        rows = [(f.batch_seq, f.file_name, f.reason)] if f else []
        return self.files.sparkSession.createDataFrame(rows, "batch_seq int, file_name string, reason string")

    def raise_for_failure(self) -> None:
        if self.failure is not None:
            f = self.failure
            raise RuntimeError(f"load stopped at file {f.batch_seq} ({f.file_name}): {f.reason}")


def _files(rows: DataFrame) -> DataFrame:
    if "batch_seq" in rows.columns:
        listed = rows.select("batch_seq", "file_name").distinct().collect()
        return rows.sparkSession.createDataFrame(
            [(r["batch_seq"], r["file_name"]) for r in listed], "batch_seq int, file_name string"
        )
    return file_order(rows).select("batch_seq", "file_name")


def load_results(
    rows: DataFrame,
    registry: Registry,
    load_time: datetime,
    mode: str = "stop",
    schema_report: DataFrame | None = None,
    sample_size: int = 5,
    files: DataFrame | None = None,
) -> LoadOutcome:
    """Plan one load of result rows (with ``file_name``, optionally ``batch_seq``).

    ``schema_report`` is the output of ``check_result_schema``; files it
    marks not ok are bad like files with a rejected row.  Without it, rows that
    lack a required column make all their files bad.  ``files`` is the
    output of ``list_result_files``; with it, files without rows count too.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    files = _files(rows) if files is None else files.select("batch_seq", "file_name")
    missing = sorted(set(RESULT_COLUMNS) - set(rows.columns))
    if missing:
        types = {field.name: field.dataType for field in RESULT_FILE_SCHEMA.fields}
        rows = rows.withColumns({name: F.lit(None).cast(types[name]) for name in missing})
    if schema_report is None and missing:
        schema_report = files.select("file_name", F.lit(missing).alias("missing"), F.lit(False).alias("ok"))
    seq_rows = rows if "batch_seq" in rows.columns else rows.join(bounded_broadcast(files), "file_name")
    # Staged rows feed the bad-file check and every delta: keep them once.
    staged = stage_results(seq_rows).persist(StorageLevel.MEMORY_AND_DISK)

    bad = staged.filter(F.col("reject_reason").isNotNull()).groupBy("batch_seq").agg(
        F.min("reject_reason").alias("reason"), F.count("*").alias("rejected_rows")
    )
    if schema_report is not None:
        schema_bad = schema_report.filter(~F.col("ok")).join(files, "file_name").select(
            "batch_seq", F.concat(F.lit("missing columns: "), F.array_join("missing", ", ")).alias("schema_reason")
        )
        # A missing column explains the rows it spoils, so it is the reason given.
        bad = bad.join(schema_bad, "batch_seq", "full").select(
            "batch_seq", F.coalesce("schema_reason", "reason").alias("reason"),
            F.coalesce("rejected_rows", F.lit(0)).alias("rejected_rows"),
        )
    bad_files = bad.join(files, "batch_seq").select("batch_seq", "file_name", "reason", "rejected_rows")

    failure = None
    failure_conflicts = None
    quarantine = None
    good = staged.filter(F.col("reject_reason").isNull())
    if mode == "quarantine":
        bad_seq = bounded_broadcast(bad.select("batch_seq"))

        def loading(df: DataFrame) -> DataFrame:
            return df.join(bad_seq, "batch_seq", "left_anti")

        quarantine = staged.filter(F.col("reject_reason").isNotNull()).unionByName(
            staged.join(bad.filter(F.col("rejected_rows") == 0).select("batch_seq"), "batch_seq", "left_semi")
            .withColumn("reject_reason", F.lit("schema"))
        )
    else:
        first = bad_files.orderBy("batch_seq").first()
        cutoff = first["batch_seq"] if first is not None else None
        if first is not None:
            failure = LoadFailure(first["batch_seq"], first["file_name"], first["reason"])
        if mode == "strict":
            candidate = good if cutoff is None else good.filter(F.col("batch_seq") < cutoff)
            cand_ids = new_identifiers(candidate, registry, load_time)
            clash = identifier_conflicts(candidate, registry, cand_ids)
            first_clash = clash.agg(F.min("batch_seq").alias("b")).first()["b"]
            if first_clash is not None and (cutoff is None or first_clash < cutoff):
                cutoff = first_clash
                name = files.filter(F.col("batch_seq") == cutoff).first()["file_name"]
                failure = LoadFailure(cutoff, name, "identifier conflict")
                failure_conflicts = conflict_sample(clash.filter(F.col("batch_seq") == cutoff), sample_size)

        def loading(df: DataFrame) -> DataFrame:
            return df if cutoff is None else df.filter(F.col("batch_seq") < cutoff)

    loaded_files = loading(files)
    loaded = loading(good)
    counted = loading(seq_rows.filter(F.col("id_pessoa").isNotNull()))
    persons = new_persons(loaded, registry, load_time)
    identifiers = new_identifiers(loaded, registry, load_time)
    events = new_events(loaded, registry, load_time)
    conflicts = identifier_conflicts(loaded, registry, identifiers)
    loaded_flag = files.join(
        loaded_files.select("batch_seq", F.lit(True).alias("loaded")), "batch_seq", "left"
    ).select("batch_seq", "file_name", F.coalesce(F.col("loaded"), F.lit(False)).alias("loaded"))
    return LoadOutcome(
        staged=staged,
        files=loaded_flag,
        loaded_rows=loaded,
        counted_rows=counted,
        persons=persons,
        identifiers=identifiers,
        events=events,
        conflicts=conflicts,
        conflict_sample=conflict_sample(conflicts, sample_size),
        bad_files=bad_files,
        quarantine=quarantine,
        failure=failure,
        failure_conflicts=failure_conflicts,
        registry=registry,
    )

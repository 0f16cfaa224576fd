"""The file-by-file stream load on small result files written here."""

from datetime import datetime, timezone
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from vigil.plans.load import load_results
from vigil.schemas import RESULT_COLUMNS as COLUMNS
from vigil.sources.registry import empty_registry, read_loads

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def write_file(folder, name, rows, arrival):
    table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(COLUMNS)},
                     schema=pa.schema([(c, pa.int64() if c == "id_pessoa" else pa.bool_() if c == "gera_alerta"
                                        else pa.string()) for c in COLUMNS]))
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (arrival, arrival))


def row(person, cpf, date="2025-01-01"):
    return (person, "violencia", "notificacao_sinan", date, "cpf", cpf, None, None, True)


def events(spark, root):
    return sorted((r.person_id, r.source_record_id or "") for r in read_loads(spark, root + "/registry").events.collect())


def test_rows_without_a_required_column_load_nothing(spark):
    rows = spark.createDataFrame([("a.parquet", *row(1, "111"))], "file_name string, id_pessoa long, " + ", ".join(
        f"{name} {'boolean' if name == 'gera_alerta' else 'string'}" for name in COLUMNS[1:]))
    outcome = load_results(rows.drop("gera_alerta"), empty_registry(spark), T0)
    assert outcome.failure.reason == "missing columns: gera_alerta" and outcome.events.count() == 0

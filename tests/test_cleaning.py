"""Cleaning rules on small rows built here, including awkward ones."""

import datetime as dt

from pyspark.sql import functions as F

from vigil.functions.numbers import percent_2dp
from vigil.functions.text import digits_only, iso_date, normalize_id_value, null_junk, strip_unicode
from vigil.operators.staging import clean_source_system, normalize_provenance, stage_results


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_strip_handles_unicode_space(spark):
    df = one_col(spark, ["  a b  ", "　x ", "\x1fy\t", None, ""])
    assert [r[0] for r in df.select(strip_unicode(F.col("v"))).collect()] == ["a b", "x", "y", None, ""]


def test_identifier_values(spark):
    rows = [("cpf", "000.000.001-00"), ("CPF", " 1-2 "), ("cns", "４５ 7"), ("cpf", None),
            ("rg", None), ("cns", "abc")]
    df = spark.createDataFrame(rows, "t string, v string")
    out = [r[0] for r in df.select(normalize_id_value(F.col("t"), F.col("v"))).collect()]
    assert out == ["00000000100", "1-2", "４５7", "", None, ""]


def test_digits_only_is_idempotent(spark):
    df = one_col(spark, ["12a3", "١٢", None, "x"])
    once = df.select(digits_only(F.col("v")).alias("v"))
    twice = once.select(digits_only(F.col("v")).alias("v"))
    assert once.collect() == twice.collect()


def test_event_dates(spark):
    values = ["2025-03-01T23:59:00-03:00", "  2025-03-01 ", "20250105", "2025-1-5", "2025-02-30",
              "20250105T1200", None, "junk", "2025-03-01 00:00:00"]
    got = [r[0] for r in one_col(spark, values).select(iso_date(F.col("v"))).collect()]
    d = dt.date
    assert got == [d(2025, 3, 1), d(2025, 3, 1), d(2025, 1, 5), None, None, None, None, None, d(2025, 3, 1)]


def test_junk_strings(spark):
    values = [" NaN ", "null", "None", "", "  ", None, " 7 "]
    got = [r[0] for r in one_col(spark, values).select(null_junk(F.col("v"))).collect()]
    assert got == [None, None, None, None, None, None, "7"]


def test_source_systems(spark):
    values = [" e-SUS  APS ", "e-sus aps", " Sinan -  Violências ", "nan", "unknown"]
    got = [r[0] for r in one_col(spark, values).select(clean_source_system(F.col("v"))).collect()]
    assert got == ["e-SUS APS", None, "Sinan - Violências", None, None]


def test_provenance_is_kept_only_as_a_pair(spark):
    rows = [("f", " e-SUS  APS ", "7"), ("f", "e-sus aps", "7"), ("f", "e-SUS APS", "NaN")]
    df = spark.createDataFrame(rows, "file_name string, banco_origem_identificacao string, id_registro_identificacao string")
    got = [(r["source_system"], r["source_record_id"]) for r in normalize_provenance(df).collect()]
    assert got == [("e-SUS APS", "7"), (None, None), (None, None)]


RESULT_SCHEMA = (
    "file_name string, id_pessoa bigint, tipo_evento string, metodo_identificacao string, "
    "data_identificacao string, tipo_identificador string, valor_identificador string, "
    "banco_origem_identificacao string, id_registro_identificacao string, gera_alerta boolean"
)


def test_stage_rejects_in_order(spark):
    rows = [
        ("a", 1, None, "x", "bad", "cpf", "1", None, None, None),
        ("a", 1, "violencia", "modelo_v2", "2025-01-01", "cpf", "1", None, None, True),
        ("a", 1, "violencia", "n_a", "2025-1-1", "cpf", "1", None, None, True),
        ("a", 1, "violencia", "n_a", "2025-01-01", "cpf", "1", None, None, None),
        ("a", 1, "violencia", "n_a", "2025-01-01", "cpf", "1", None, None, False),
        ("a", None, "violencia", "n_a", "2025-01-01", "cpf", "1", None, None, False),
        ("a", 1, "violencia", "n_a", "2025-01-01", "rg", "1", None, None, False),
    ]
    staged = stage_results(spark.createDataFrame(rows, RESULT_SCHEMA)).collect()
    assert [r["reject_reason"] for r in staged] == ["event_type", "method", "event_date", "raises_alert", None]


def test_percent_rounding(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (2, 3), (0, 0), (5, None), (1, 8)], "n long, d long")
    got = [r[0] for r in df.select(percent_2dp(F.col("n"), F.col("d")).cast("string")).collect()]
    assert got == ["1.01", "33.33", "66.67", None, None, "12.50"]

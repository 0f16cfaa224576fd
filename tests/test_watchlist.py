"""Watchlist statuses on a small sheet and registry built here (names made up)."""

import datetime as dt

import pytest

from vigil.operators.watchlist import (
    match_watchlist, sheet_statuses, verify_watchlist, watchlist_alert_summary, watchlist_status,
)
from vigil.schemas import TABLE_SCHEMAS
from vigil.sources.registry import Registry

T = dt.datetime(2026, 1, 1)
EVENTS = TABLE_SCHEMAS["reg_events"]


def sheet(spark, rows):
    full = [(row_id, "Nome Teste", None, None, person) + (None,) * 14 for row_id, person in rows]
    return spark.createDataFrame(full, TABLE_SCHEMAS["watchlist"])


def registry(spark):
    ids = spark.createDataFrame([(4, "cpf", "4", T)], TABLE_SCHEMAS["reg_identifiers"])
    events = spark.createDataFrame([
        (1, "violencia", "n_a", dt.date(2025, 1, 1), None, None, True, T),
        (2, "outro", "notificacao_sinan", dt.date(2025, 1, 1), "Sinan - Violências", "1", False, T),
        (2, "violencia", "modelo_semantica_explicita", dt.date(2025, 1, 1), None, None, False, T),
        (3, "violencia", None, dt.date(2025, 1, 1), None, None, None, T),
        (5, "violencia", "notificacao_sinan", dt.date(2025, 1, 1), None, None, True, T),
        (5, "violencia", "modelo_classificacao_provavel", dt.date(2025, 1, 1), None, None, True, T),
        (5, "violencia", "n_a", dt.date(2025, 1, 2), None, None, False, T),
    ], EVENTS)
    return Registry(identifiers=ids, events=events)


ROWS = [("10", "1"), ("2", "2"), ("3", "3"), ("4", "4"), ("5", ""), ("6", None), ("7", "99"), ("8", "5")]


def test_statuses_and_methods(spark):
    report = verify_watchlist(sheet(spark, ROWS), registry(spark)).collect()
    assert [r["row_id"] for r in report] == ["2", "3", "4", "5", "6", "7", "8", "10"]
    by = {r["row_id"]: r for r in report}
    assert {k: v["status"] for k, v in by.items()} == {
        "10": "alert", "2": "no_alert", "3": "no_alert", "4": "no_event", "5": "blank_id",
        "6": "blank_id", "7": "not_found", "8": "alert"}
    assert by["2"]["methods_without_alert"] == ["modelo_semantica_explicita", "notificacao_sinan"]
    assert by["2"]["methods_with_alert"] is None and by["3"]["in_alert"] is None
    assert by["8"]["methods_with_alert"] == ["modelo_classificacao_provavel", "notificacao_sinan"]
    assert by["8"]["methods_without_alert"] == ["n_a"]


def test_step_by_step_equals_report(spark):
    reg = registry(spark)
    matched = match_watchlist(sheet(spark, ROWS), reg)
    summary = watchlist_alert_summary(matched)
    statuses = {r["row_id"]: r["status"] for r in watchlist_status(matched, summary).collect()}
    report = {r["row_id"]: r["status"] for r in verify_watchlist(sheet(spark, ROWS), reg).collect()}
    assert statuses == report
    counts = {r["row_id"]: r["n_events"] for r in summary.collect()}
    assert counts["8"] == 3 and counts["7"] == 0


def test_non_numeric_person_id_fails(spark):
    with pytest.raises(Exception):
        verify_watchlist(sheet(spark, [("1", "abc")]), registry(spark)).collect()


def test_per_person_summary_equals_summary_of_matched_rows(spark):
    reg = registry(spark)
    cols = ["row_id", "n_events", "in_alert", "methods_with_alert", "methods_without_alert"]
    via_match = watchlist_alert_summary(match_watchlist(sheet(spark, ROWS), reg)).select(*cols).collect()
    per_person = sheet_statuses(sheet(spark, ROWS), reg).select(*cols).collect()
    assert sorted(via_match) == sorted(per_person)

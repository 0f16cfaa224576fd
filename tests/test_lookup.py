"""Lookup rules on small registries and request bodies built here."""

import datetime as dt
import json


from vigil.operators.lookup import (
    answer_from_index, answer_requests, best_alert, eligible_alerts, identifier_alert_index, parse_lookup_rows,
)
from vigil.operators.metrics import lookup_daily_metrics

IDS = "person_id bigint, id_type string, id_value string, created_at timestamp"
EVENTS = ("person_id bigint, event_type string, method string, event_date date, source_system string, "
          "source_record_id string, raises_alert boolean, created_at timestamp")
T = dt.datetime(2026, 1, 1)


def registry(spark):
    identifiers = [(1, "cpf", "11111111111", T), (2, "cpf", "22222222222", T), (3, "cpf", "", T),
                   (3, "cns", "333", T)]
    events = [
        (1, "violencia", "notificacao_sinan", dt.date(2020, 1, 1), "Sinan - Violências", "5", True, T),
        (1, "violencia", "modelo_classificacao_provavel", dt.date(2025, 1, 1), None, None, True, T),
        (2, "violencia", "n_a", dt.date(2025, 1, 1), None, None, True, T),
        (3, "violencia", "modelo_semantica_explicita", dt.date(2024, 1, 1), "e-SUS APS", "9", False, T),
    ]
    return spark.createDataFrame(identifiers, IDS), spark.createDataFrame(events, EVENTS)


def requests(spark, bodies, path="/api/v1/relacao/violencia"):
    rows = [(i, dt.datetime(2026, 3, 1, 1, 0), path, body if isinstance(body, bytes) else json.dumps(body).encode())
            for i, body in enumerate(bodies, start=1)]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, path string, body binary")
    return parse_lookup_rows(df)


def pair(kind, value):
    return {"tipo": kind, "valor": value}


def answers(spark, bodies, path="/api/v1/relacao/violencia"):
    ids, events = registry(spark)
    out = answer_requests(requests(spark, bodies, path), ids, events)
    return {r["request_id"]: r for r in out.collect()}


def test_statuses(spark):
    got = answers(spark, [
        {"identificadores": [pair("cpf", "111.111.111-11"), pair("cpf", "999")]},
        {"identificadores": [pair("cpf", "11111111111"), pair("cpf", "222.222.222-22")]},
        {"identificadores": [pair("cpf", "abc")]},
        {"identificadores": [pair("cpf", "22222222222")]},
        {"identificadores": [pair("CPF", "11111111111")]},
    ])
    assert got[1]["status"] == "positive" and got[1]["method"] == "notificacao_sinan"
    assert got[1]["event_date"] == "2020-01-01" and got[1]["source_record_id"] == "5"
    assert got[2]["status"] == "conflict" and got[2]["related"] is None
    assert got[3]["status"] == "negative" and got[3]["related"] is False
    assert got[4]["status"] == "negative"
    assert got[5]["status"] == "negative"


def test_identifier_counts_and_bodies(spark):
    one = pair("cpf", "11111111111")
    got = answers(spark, [
        {"identificadores": []},
        {"identificadores": [one]},
        {"identificadores": [one] * 10},
        {"identificadores": [one] * 11},
        {"identificadores": [{"tipo": "cpf", "valor": 11111111111}]},
        {"identificadores": [{"tipo": "cpf"}]},
        {"identificadores": [{"tipo": "cpf", "valor": None}]},
        {"identificadores": [1]},
        [one],
        b"",
        b"\xff\xfe",
        {"identificadores": [{"tipo": "cpf", "valor": "11111111111", "extra": 1}]},
    ])
    status = {k: v["status"] for k, v in got.items()}
    assert status == {1: "invalid", 2: "positive", 3: "positive", 4: "invalid", 5: "invalid", 6: "invalid",
                      7: "invalid", 8: "invalid", 9: "invalid", 10: "invalid", 11: "invalid", 12: "positive"}


def test_event_type_is_exact(spark):
    got = answers(spark, [{"identificadores": [pair("cpf", "11111111111")]}], path="/api/v1/relacao/Violencia")
    assert got[1]["status"] == "invalid" and got[1]["event_type"] == "Violencia"


def test_parsed_identifiers_keep_order_and_normalise(spark):
    parsed = requests(spark, [{"identificadores": [pair("cns", " ４5 "), pair("rg", "  x y "), pair("cpf", "1")]}])
    row = parsed.collect()[0]
    assert [(p["id_type"], p["id_value"]) for p in row["identifiers"]] == [("cns", "４5"), ("rg", "x y"), ("cpf", "1")]


def test_best_alert_ties(spark):
    events = spark.createDataFrame([
        (1, "violencia", "modelo_classificacao_provavel", dt.date(2025, 1, 1), None, "10", True, T),
        (1, "violencia", "modelo_classificacao_provavel", dt.date(2025, 1, 1), None, "9", True, T),
        (2, "violencia", "modelo_semantica_explicita", dt.date(2025, 1, 1), "e-SUS APS", None, True, T),
        (2, "violencia", "modelo_semantica_explicita", dt.date(2025, 1, 1), "e-SUS APS", "1", True, T),
        (3, "violencia", "notificacao_sinan", dt.date(2025, 1, 1), None, "1", None, T),
    ], EVENTS)
    best = {r["person_id"]: r["source_record_id"] for r in best_alert(eligible_alerts(events)).collect()}
    assert best == {1: "9", 2: "1"}


def test_conflicts_and_negatives_count_as_n_a_calls(spark):
    got = answers(spark, [
        {"identificadores": [pair("cpf", "11111111111"), pair("cpf", "22222222222")]},
        {"identificadores": [pair("cpf", "11111111111")]},
        {"identificadores": []},
    ])
    ids, events = registry(spark)
    out = answer_requests(requests(spark, [
        {"identificadores": [pair("cpf", "11111111111"), pair("cpf", "22222222222")]},
        {"identificadores": [pair("cpf", "11111111111")]},
        {"identificadores": []},
    ]), ids, events)
    metrics = {r["method"]: (r["calls"], r["positives"]) for r in lookup_daily_metrics(out).collect()}
    assert metrics == {"n_a": (1, 0), "notificacao_sinan": (1, 1)}
    assert len(got) == 3


def test_day_follows_the_zone(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 2, 1, 0), "/e", "violencia", "negative", None)],
        "request_id bigint, requested_at timestamp, endpoint string, event_type string, status string, method string",
    )
    assert lookup_daily_metrics(df, "America/Recife").collect()[0]["day"] == dt.date(2026, 3, 1)
    assert lookup_daily_metrics(df).collect()[0]["day"] == dt.date(2026, 3, 2)


def test_index_answers_equal_registry_answers(spark):
    one, two = pair("cpf", "11111111111"), pair("cpf", "22222222222")
    bodies = [
        {"identificadores": [one]},
        {"identificadores": [one, two]},
        {"identificadores": [two]},
        {"identificadores": [pair("cns", " 333 ")]},
        {"identificadores": [pair("cpf", "")]},
        {"identificadores": [one, pair("cpf", "999"), one]},
        {"identificadores": [one] * 11},
        b"not json",
    ]
    ids, events = registry(spark)
    columns = ("request_id", "status", "related", "method", "event_date", "source_system", "source_record_id")
    for path in ("/api/v1/relacao/violencia", "/api/v1/relacao/outro"):
        parsed = requests(spark, bodies, path)
        direct = answer_requests(parsed, ids, events).select(*columns).collect()
        index = identifier_alert_index(ids, events)
        for cut in (False, True):
            assert sorted(direct) == sorted(
                answer_requests(parsed, ids, events, cut_registry=cut).select(*columns).collect())
            indexed = answer_from_index(parsed, index, cut_registry=cut).select(*columns).collect()
            assert sorted(direct) == sorted(indexed)
            assert len(indexed) == len(bodies)

"""Load rules on small result files built here."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from vigil.plans.load import load_results
from vigil.sources.registry import Registry, empty_registry, read_loads, write_registry

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
SCHEMA = (
    "file_name string, id_pessoa bigint, tipo_evento string, metodo_identificacao string, "
    "data_identificacao string, tipo_identificador string, valor_identificador string, "
    "banco_origem_identificacao string, id_registro_identificacao string, gera_alerta boolean"
)


def r(file, person, cpf="111.111.111-11", method="notificacao_sinan", date="2025-01-01", system=None,
      record=None, alert=True, kind="cpf", event="violencia"):
    return (file, person, event, method, date, kind, cpf, system, record, alert)


def load(spark, rows, registry=None, mode="stop"):
    df = spark.createDataFrame(rows, SCHEMA)
    return load_results(df, registry or empty_registry(spark), T0, mode)


def as_registry(spark, outcome, base=None):
    base = base or empty_registry(spark)
    added = Registry(
        identifiers=outcome.identifiers.select("person_id", "id_type", "id_value", "created_at"),
        events=outcome.events.drop("batch_seq"),
    )
    return Registry(identifiers=spark.createDataFrame(base.union(added).identifiers.collect(), base.identifiers.schema),
                    events=spark.createDataFrame(base.union(added).events.collect(), base.events.schema))


def test_first_owner_wins_and_loser_still_loads(spark):
    out = load(spark, [r("f1", 2), r("f1", 1)])
    assert [(x["person_id"], x["id_value"]) for x in out.identifiers.collect()] == [(1, "11111111111")]
    conflicts = out.conflicts.collect()
    assert [(c["new_person_id"], c["existing_person_id"]) for c in conflicts] == [(2, 1)]
    assert sorted(x["person_id"] for x in out.persons.collect()) == [1, 2]
    assert sorted(x["person_id"] for x in out.events.collect()) == [1, 2]


def test_earlier_file_owns_over_lower_id(spark):
    out = load(spark, [r("f2", 1), r("f1", 5)])
    assert [x["person_id"] for x in out.identifiers.collect()] == [5]


def test_reload_adds_only_unsourced_events(spark):
    rows = [r("f1", 1, system="e-SUS APS", record="9", method="modelo_semantica_explicita"),
            r("f1", 1, method="modelo_classificacao_provavel")]
    first = load(spark, rows)
    registry = as_registry(spark, first)
    again = load(spark, rows, registry)
    assert again.persons.count() == 0 and again.identifiers.count() == 0
    events = again.events.collect()
    assert [(e["method"], e["source_system"]) for e in events] == [("modelo_classificacao_provavel", None)]


def test_known_event_with_flipped_flag_is_not_inserted(spark):
    first = load(spark, [r("f1", 1, system="Sinan - Violências", record="77")])
    registry = as_registry(spark, first)
    again = load(spark, [r("f1", 1, system="Sinan - Violências", record="77", alert=False, date="2025-02-02")], registry)
    assert again.events.count() == 0


def test_sourced_candidates_prefer_earliest_file_then_latest_date_then_alert(spark):
    rows = [r("f2", 1, system="Sinan - Violências", record="5", date="2025-09-09"),
            r("f1", 1, system="Sinan - Violências", record="5", date="2025-01-01", alert=False),
            r("f1", 1, system="Sinan - Violências", record="5", date="2025-03-03", alert=False),
            r("f1", 1, system="Sinan - Violências", record="5", date="2025-03-03", alert=True)]
    events = load(spark, rows).events.collect()
    assert [(e["batch_seq"], str(e["event_date"]), e["raises_alert"]) for e in events] == [(1, "2025-03-03", True)]


def test_bad_file_stops_the_load(spark):
    rows = [r("f1", 1), r("f2", 2, method="bogus"), r("f3", 3, cpf="333")]
    out = load(spark, rows)
    assert out.failure.batch_seq == 2 and out.failure.reason == "method"
    assert [x["person_id"] for x in out.persons.collect()] == [1]
    quarantine = load(spark, rows, mode="quarantine")
    assert sorted(x["person_id"] for x in quarantine.persons.collect()) == [1, 3]
    assert [(q["file_name"], q["reject_reason"]) for q in quarantine.quarantine.collect()] == [("f2", "method")]


def test_strict_mode_stops_at_the_conflicting_file(spark):
    rows = [r("f1", 1, cpf="1"), r("f2", 2, cpf="1"), r("f3", 3, cpf="3")]
    strict = load(spark, rows, mode="strict")
    assert strict.failure.batch_seq == 2 and strict.failure.reason == "identifier conflict"
    assert [x["person_id"] for x in strict.persons.collect()] == [1]
    assert strict.failure_conflicts.count() == 1


def test_summary_counts(spark):
    rows = [r("f1", None), r("f1", 1, kind="rg"), r("f1", 1)]
    summary = {s["file_name"]: s for s in load(spark, rows).summary().collect()}
    assert (summary["f1"]["rows_counted"], summary["f1"]["rows_staged"]) == (2, 1)
    assert summary[None]["persons_inserted"] == 1


def test_empty_identifier_is_never_registered(spark):
    out = load(spark, [r("f1", 1, cpf=None), r("f1", 2, cpf="abc")])
    assert out.identifiers.count() == 0
    assert out.persons.count() == 2 and out.events.count() == 2


def test_one_multi_file_load_equals_sequential_loads(spark):
    rows = [r("f1", 1, cpf="1"), r("f1", 2, cpf="2", system="e-SUS APS", record="4"),
            r("f2", 3, cpf="1"), r("f2", 2, cpf="2", system="e-SUS APS", record="4", date="2025-05-05"),
            r("f3", 4, cpf="9", method="n_a"), r("f3", 1, cpf="8")]
    together = load(spark, rows)
    registry = empty_registry(spark)
    persons, identifiers, events = set(), set(), set()
    for name in ("f1", "f2", "f3"):
        step = load(spark, [x for x in rows if x[0] == name], registry)
        persons |= {p["person_id"] for p in step.persons.collect()}
        identifiers |= {(i["person_id"], i["id_value"]) for i in step.identifiers.collect()}
        events |= {(e["person_id"], e["method"], str(e["event_date"]), e["source_record_id"]) for e in step.events.collect()}
        registry = as_registry(spark, step, registry)
    assert {p["person_id"] for p in together.persons.collect()} == persons
    assert {(i["person_id"], i["id_value"]) for i in together.identifiers.collect()} == identifiers
    assert {(e["person_id"], e["method"], str(e["event_date"]), e["source_record_id"])
            for e in together.events.collect()} == events


def test_registry_write_checks_deltas_and_replaces_only_its_load(spark, tmp_path):
    root = str(tmp_path / "registry")
    first = load(spark, [r("f1", 1), r("f1", 2, cpf="222")])
    write_registry(first.persons, first.identifiers, first.events, root, "load-1", T0)
    second = load(spark, [r("f1", 3, cpf="333")])
    write_registry(second.persons, second.identifiers, second.events, root, "load-2", T0)
    # Rewriting load-2 replaces it and leaves load-1 alone.
    write_registry(second.persons, second.identifiers, second.events, root, "load-2", T0)
    got = read_loads(spark, root)
    assert sorted(x["person_id"] for x in got.identifiers.collect()) == [1, 2, 3]

    two_owners = first.identifiers.withColumn("id_value", F.lit("999"))
    with pytest.raises(ValueError, match="two owners"):
        write_registry(first.persons, two_owners, first.events, root, "load-3", T0)
    half = first.events.withColumn("source_system", F.lit("e-SUS APS"))
    with pytest.raises(ValueError, match="half a provenance"):
        write_registry(first.persons, first.identifiers, half, root, "load-3", T0)
    blank = first.identifiers.withColumn("id_value", F.lit(""))
    with pytest.raises(ValueError, match="missing key"):
        write_registry(first.persons, blank, first.events, root, "load-3", T0)
    assert sorted(x["person_id"] for x in read_loads(spark, root).identifiers.collect()) == [1, 2, 3]


def test_conflict_report_names_the_owner_file(spark):
    registered = spark.createDataFrame(
        [(7, "cpf", "777", T0)], "person_id bigint, id_type string, id_value string, created_at timestamp"
    )
    base = Registry(identifiers=registered, events=empty_registry(spark).events)
    out = load(spark, [r("f1", 1, cpf="111"), r("f1", 2, cpf="111"), r("f2", 3, cpf="111"), r("f2", 3, cpf="111"),
                       r("f2", 4, cpf="777")], base)
    got = sorted(
        (x["file_name"], x["new_person_id"], x["existing_person_id"], x["owner_file_name"], x["rows"])
        for x in out.conflict_report().collect()
    )
    assert got == [("f1", 2, 1, "f1", 1), ("f2", 3, 1, "f1", 2), ("f2", 4, 7, None, 1)]


def test_schema_report_fails_its_file(spark):
    rows = [r("f1", 1, cpf="111"), r("f2", 2, cpf="222"), r("f3", 3, cpf="333")]
    report = spark.createDataFrame(
        [("f1", [], True), ("f2", ["gera_alerta"], False), ("f3", [], True)],
        "file_name string, missing array<string>, ok boolean",
    )
    df = spark.createDataFrame(rows, SCHEMA)
    stopped = load_results(df, empty_registry(spark), T0, "stop", schema_report=report)
    assert (stopped.failure.batch_seq, stopped.failure.file_name) == (2, "f2")
    assert stopped.failure.reason == "missing columns: gera_alerta"
    assert [x["person_id"] for x in stopped.identifiers.collect()] == [1]
    kept = load_results(df, empty_registry(spark), T0, "quarantine", schema_report=report)
    assert sorted(x["person_id"] for x in kept.identifiers.collect()) == [1, 3]
    assert [(x["file_name"], x["reject_reason"]) for x in kept.quarantine.collect()] == [("f2", "schema")]


def test_failure_is_reported_for_a_file_without_rows(spark):
    """A file lacking a column stops the load even if no row of it exists."""
    files = spark.createDataFrame([(1, "f1"), (2, "empty"), (3, "f3")], "batch_seq int, file_name string")
    rows = spark.createDataFrame([r("f1", 1), r("f3", 3)], SCHEMA).join(files, "file_name")
    checked = spark.createDataFrame([("f1", [], True), ("empty", ["gera_alerta"], False), ("f3", [], True)],
                                    "file_name string, missing array<string>, ok boolean")
    out = load_results(rows, empty_registry(spark), T0, schema_report=checked, files=files)
    assert [tuple(x) for x in out.failure_report().collect()] == [(2, "empty", "missing columns: gera_alerta")]
    assert [x["person_id"] for x in out.persons.collect()] == [1]
    out.release()

"""Export rules on small linkage tables built here."""

import datetime as dt

from vigil.operators import export as ex
from vigil.schemas import TABLE_SCHEMAS
from vigil.sources.tables import Linkage

UTC = dt.timezone.utc


def ts(y, m, d, h=12):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


def linkage(spark, records, people, sources=(), labels=(), facilities=((1, 22187), (2, 5))):
    kinds = [(1, "Padrão semântico", "física"), (2, "Classificação", "sexual"), (3, "Classificação ", "x"),
             (4, "Classificação", None)]
    return Linkage(
        records=spark.createDataFrame(records, TABLE_SCHEMAS["link_records"]),
        people=spark.createDataFrame(people, TABLE_SCHEMAS["people"]),
        facilities=spark.createDataFrame(list(facilities), TABLE_SCHEMAS["facilities"]),
        source_records=spark.createDataFrame(list(sources), TABLE_SCHEMAS["source_records"]),
        record_labels=spark.createDataFrame(list(labels), TABLE_SCHEMAS["record_labels"]),
        label_kinds=spark.createDataFrame(kinds, TABLE_SCHEMAS["label_kinds"]),
    )


def test_cohort_boundaries(spark):
    records = [(1, 10, dt.datetime(2025, 1, 1, 0, 0, tzinfo=UTC), 18, 1),
               (2, 10, ts(2025, 5, 1), 17, 1),
               (3, 11, ts(2025, 5, 1), 40, 1),
               (4, 12, ts(2025, 5, 1), 40, 1),
               (5, 10, dt.datetime(2024, 12, 31, 23, 59, tzinfo=UTC), 40, 1),
               (6, None, ts(2025, 5, 1), 40, 1),
               (7, 10, None, 40, 1),
               (8, 10, ts(2025, 5, 1), None, None)]
    people = [(10, "F"), (11, None), (12, "f")]
    link = linkage(spark, records, people)
    kept = ex.select_cohort(link.records, link.people).collect()
    assert [(r["record_id"], str(r["event_date"])) for r in kept] == [(1, "2025-01-01")]


def test_blank_card_hides_later_sources(spark):
    records = [(1, 10, ts(2025, 5, 1), 30, 1), (2, 10, ts(2025, 5, 2), 30, 1)]
    sources = [(1, "esus_aps", 100, None, None, " "), (1, "sinan_viol", None, "0000007", None, "8"),
               (2, "sih", None, None, None, " 42 "), (2, "sim", None, None, None, None)]
    link = linkage(spark, records, [(10, "F")], sources)
    cohort = ex.select_cohort(link.records, link.people)
    assert [(r["id_type"], r["id_value"]) for r in ex.coalesce_cns(cohort, link.source_records).collect()] == [("cns", "42")]


def test_latest_evidence_prefers_highest_record_number(spark):
    evidence = spark.createDataFrame(
        [(1, "violencia", "notificacao_sinan", dt.date(2025, 1, 1), "Sinan - Violências", 9),
         (1, "violencia", "notificacao_sinan", dt.date(2025, 1, 1), "Sinan - Violências", 10),
         (1, "violencia", "notificacao_sinan", dt.date(2025, 1, 1), "Sinan - Violências", None),
         (1, "violencia", "modelo_classificacao_provavel", dt.date(2025, 2, 1), None, None),
         (1, "violencia", "modelo_classificacao_provavel", dt.date(2025, 1, 1), None, None)],
        "person_id bigint, event_type string, method string, event_date date, source_system string, source_record_id bigint")
    got = sorted((r["method"], r["source_record_id"], str(r["event_date"])) for r in ex.latest_evidence(evidence).collect())
    assert got == [("modelo_classificacao_provavel", None, "2025-02-01"), ("notificacao_sinan", 10, "2025-01-01")]


def test_facility_gate_filters_or_flags(spark):
    records = [(1, 10, ts(2025, 5, 1), 30, 1), (2, 20, ts(2025, 5, 1), 30, 2)]
    sources = [(1, "sinan_viol", None, "0000007", None, None), (1, "esus_aps", 50, None, " 123.456 ", None),
               (2, "sinan_viol", None, "8", None, None),
               (2, "esus_aps", 55, None, "999", None)]
    labels = [(1, 2), (1, 3), (2, 1), (2, 4)]
    link = linkage(spark, records, [(10, "F"), (20, "F")], sources, labels)
    filtered = ex.export_alerts(link).collect()
    assert sorted((r["id_pessoa"], r["metodo_identificacao"], r["id_registro_identificacao"]) for r in filtered) == [
        (10, "modelo_classificacao_provavel", None), (10, "notificacao_sinan", 7)]
    assert {r["valor_identificador"] for r in filtered} == {"123.456"}
    flagged = ex.export_alerts(link, ex.ExportParams(gate="flag")).collect()
    assert sorted((r["id_pessoa"], r["metodo_identificacao"], r["gera_alerta"]) for r in flagged) == [
        (10, "modelo_classificacao_provavel", True), (10, "notificacao_sinan", True),
        (20, "modelo_semantica_explicita", False), (20, "notificacao_sinan", False)]

"""Properties: cleaning is idempotent, results do not depend on partitioning,
and a load into an empty registry leaves nothing for the rule audit to find."""

from collections import Counter
from dataclasses import replace

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import norm
from vigil import jobs
from vigil.functions.text import collapse_whitespace, digits_only, null_junk, strip_unicode
from vigil.operators import export as ex
from vigil.operators import lookup as lk
from vigil.operators.registry_ops import audit_constraints, erase_persons
from vigil.operators.watchlist import person_key, verify_watchlist
from vigil.plans.load import load_results
from vigil.plans.lookup import lookup_batch
from vigil.schemas import TABLE_SCHEMAS
from vigil.sources.registry import empty_registry
from vigil.sources.tables import read_linkage

# Text with white space of every kind, separators, digits of other scripts and placeholders.
TEXTS = st.lists(
    st.one_of(
        st.text(alphabet=st.characters(codec="utf-8"), max_size=12),
        st.sampled_from([" null ", "NaN", " None ", "\x1c", "", "１２３", "٤٥٦", "a b"]),
    ),
    max_size=20,
)


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_cleaning_rules_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for rule in (strip_unicode, collapse_whitespace, digits_only, null_junk):
        once = df.select(rule(F.col("v")).alias("v"))
        twice = once.select(rule(F.col("v")).alias("v"))
        assert [r["v"] for r in once.collect()] == [r["v"] for r in twice.collect()], rule.__name__


def _multiset(df):
    return Counter(tuple(norm(r[c]) for c in df.columns) for r in df.collect())


def test_load_does_not_depend_on_partitioning(spark, data_root):
    folder = str(data_root / "sf0.01")
    rows, registry = jobs._rows(spark, folder), jobs.read_registry(spark, folder)
    one = load_results(rows.coalesce(1), registry, jobs.LOAD_TIME)
    many = load_results(rows.repartition(7, "id_pessoa"), registry, jobs.LOAD_TIME)
    for part in ("persons", "identifiers", "events", "conflict_sample"):
        assert _multiset(getattr(one, part)) == _multiset(getattr(many, part)), part
    assert _multiset(one.summary()) == _multiset(many.summary())


def test_lookup_and_export_do_not_depend_on_partitioning(spark, data_root):
    folder = str(data_root / "sf0.01")
    log, registry = jobs._log(spark, folder), jobs.read_registry(spark, folder)
    assert _multiset(lookup_batch(log.coalesce(1), registry, jobs.service_policy())) == _multiset(
        lookup_batch(log.repartition(9), registry, jobs.service_policy()))
    link = read_linkage(spark, folder)
    spread = replace(link, records=link.records.repartition(9), source_records=link.source_records.repartition(5),
                     record_labels=link.record_labels.repartition(3))
    assert _multiset(ex.export_alerts(link)) == _multiset(ex.export_alerts(spread))


def test_audit_finds_nothing_after_a_load_into_an_empty_registry(spark, data_root):
    folder = str(data_root / "sf0.01")
    outcome = load_results(jobs._rows(spark, folder), empty_registry(spark), jobs.LOAD_TIME)
    metrics = spark.createDataFrame([], TABLE_SCHEMAS["endpoint_metrics"])
    report = audit_constraints(outcome.identifiers.drop("batch_seq"), outcome.events.drop("batch_seq"), metrics)
    found = {r["rule"]: r["violations"] for r in report.collect()}
    assert found and all(v == 0 for v in found.values()), found
    assert outcome.identifiers.count() > 0 and outcome.events.count() > 0


def test_erased_persons_leave_no_trace_in_lookups_watchlist_or_index(spark, data_root):
    folder = str(data_root / "sf0.01")
    registry, sheet, log = jobs.read_registry(spark, folder), jobs._sheet(spark, folder), jobs._log(spark, folder)
    # Erase every registered person the watchlist names.
    named = sheet.select(person_key(F.col("id_pessoa")).alias("person_id")).dropna()
    erased = {r["person_id"] for r in named.join(registry.person_ids(), "person_id").collect()}
    assert erased
    reduced = erase_persons(registry, spark.createDataFrame([(p,) for p in erased], "person_id bigint"))

    index = lk.identifier_alert_index(reduced.identifiers, reduced.events)
    assert index.filter(F.col("person_id").isin(*erased)).count() == 0

    report = verify_watchlist(sheet, reduced).select(person_key(F.col("id_pessoa")).alias("pid"), "status")
    statuses = [r["status"] for r in report.filter(F.col("pid").isin(*erased)).collect()]
    assert statuses and set(statuses) == {"not_found"}

    parsed = lk.validate_requests(lk.parse_requests(log)).filter("valid")
    before = lk.resolve_identifiers(parsed, registry.identifiers).collect()
    only_erased = {r["request_id"] for r in before if r["person_ids"] and set(r["person_ids"]) <= erased}
    after = {r["request_id"]: r["status"] for r in lookup_batch(log, reduced, jobs.service_policy()).collect()}
    assert all(after[i] == "negative" for i in only_erased if i in after)
    assert any(i in after for i in only_erased)

"""Laws the jobs promise, checked on the given tables: maintenance jobs change
no answer, counters add up, cleaning keeps provenance paired."""

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from compare import norm
from vigil import jobs
from vigil.operators import metrics, registry_ops, staging
from vigil.operators.watchlist import verify_watchlist
from vigil.plans.lookup import lookup_batch
from vigil.schemas import NO_METHOD
from vigil.sources.registry import Registry

SCALES = ["sf0.01", "odd"]
AS_OF = datetime(2026, 7, 15, tzinfo=timezone.utc)


def _multiset(df):
    return Counter(tuple(norm(r[c]) for c in df.columns) for r in df.collect())


# Collapsing reload repeats changes no lookup answer and no watchlist status;
# filling legacy defaults changes no lookup answer (the watchlist then lists
# the filled-in method among those without an alert).
@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("rewrite, watchlist_too", [("dedupe_registry_events", True), ("upgrade_legacy_events", False)])
def test_event_rewrites_change_no_answer(spark, data_root, scale, rewrite, watchlist_too):
    folder = str(data_root / scale)
    registry, log, sheet = jobs.read_registry(spark, folder), jobs._log(spark, folder), jobs._sheet(spark, folder)
    rewritten = Registry(identifiers=registry.identifiers,
                         events=getattr(registry_ops, rewrite)(registry.events))
    assert _multiset(lookup_batch(log, registry, jobs.service_policy())) == _multiset(
        lookup_batch(log, rewritten, jobs.service_policy()))
    if watchlist_too:
        assert _multiset(verify_watchlist(sheet, registry)) == _multiset(verify_watchlist(sheet, rewritten))


@pytest.mark.parametrize("scale", SCALES)
def test_upgrade_legacy_events_is_idempotent(spark, data_root, scale):
    events = jobs.read_registry(spark, str(data_root / scale)).events
    once = registry_ops.upgrade_legacy_events(events)
    assert _multiset(once) == _multiset(registry_ops.upgrade_legacy_events(once))


@pytest.mark.parametrize("scale", SCALES)
def test_daily_counters_positives_equal_calls_for_real_methods(spark, data_root, scale):
    counters = jobs.lookup_daily_metrics_job(spark, str(data_root / scale)).collect()
    assert counters
    for row in counters:
        assert row["positives"] == (0 if row["method"] == NO_METHOD else row["calls"])


@pytest.mark.parametrize("scale", SCALES)
def test_merging_deltas_one_by_one_equals_merging_their_sum(spark, data_root, scale):
    folder = str(data_root / scale)
    stored = metrics.upgrade_legacy_metrics(jobs._stored_metrics(spark, folder))
    answers = jobs._answers(spark, folder)
    cut = answers.agg(F.percentile_approx(F.unix_seconds("requested_at"), 0.5)).first()[0]
    early = answers.filter(F.unix_seconds("requested_at") <= cut)
    late = answers.filter(F.unix_seconds("requested_at") > cut)
    assert early.count() and late.count()
    stepwise = metrics.merge_daily_metrics(
        metrics.merge_daily_metrics(stored, metrics.lookup_daily_metrics(early), AS_OF),
        metrics.lookup_daily_metrics(late), AS_OF,
    )
    at_once = metrics.merge_daily_metrics(stored, metrics.lookup_daily_metrics(answers), AS_OF)
    assert _multiset(stepwise) == _multiset(at_once)


@pytest.mark.parametrize("scale", SCALES)
def test_legacy_counter_upgrade_keeps_totals(spark, data_root, scale):
    stored = jobs._stored_metrics(spark, str(data_root / scale))
    upgraded = metrics.upgrade_legacy_metrics(stored)
    totals = [F.sum("calls").alias("calls"), F.sum("positives").alias("positives")]
    assert stored.agg(*totals).first() == upgraded.agg(*totals).first()


@pytest.mark.parametrize("scale", SCALES)
def test_provenance_comes_in_pairs(spark, data_root, scale):
    paired = staging.normalize_provenance(jobs._rows(spark, str(data_root / scale)))
    assert paired.filter(F.col("source_system").isNull() != F.col("source_record_id").isNull()).count() == 0

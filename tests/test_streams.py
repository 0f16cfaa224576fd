"""The streaming audit, lookup and counters equal their batch jobs on the given tables."""

from collections import Counter

import pytest

from compare import norm
from vigil import jobs


def _multiset(df, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_lookup_equals_batch_lookup(spark, data_root, scale):
    folder = str(data_root / scale)
    batch = jobs._answers(spark, folder)
    stream = jobs.stream_lookup_job(spark, folder)
    assert _multiset(stream, batch.columns) == _multiset(batch, batch.columns)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_stream_counters_and_audit_equal_batch(spark, data_root, scale):
    folder = str(data_root / scale)
    counters = jobs.lookup_daily_metrics_job(spark, folder)
    cols = ["endpoint", "event_type", "method", "day", "calls", "positives"]
    assert _multiset(jobs.stream_daily_metrics_job(spark, folder), cols) == _multiset(counters, cols)
    audit = jobs.audit_request_auth_job(spark, folder)
    assert _multiset(jobs.stream_request_audit_job(spark, folder), audit.columns) == _multiset(audit, audit.columns)

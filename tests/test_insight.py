"""Reports on lookups agree with the answers they are drawn from."""

import hashlib
from collections import defaultdict

import pytest

from vigil import jobs

FIELDS = ("status", "method", "event_date", "source_system", "source_record_id")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_access_report_counts_each_answered_lookup(spark, data_root, scale):
    tables = str(data_root / scale)
    answers = {r.request_id: r for r in jobs.lookup_batch_job(spark, tables).collect()}
    persons = {r.request_id: r.person_ids for r in jobs.resolve_identifiers_job(spark, tables).collect()}
    keys = {r.request_id: r.api_key for r in jobs.read_table(spark, tables, "api_requests").collect()}
    want = defaultdict(list)
    for request, answer in answers.items():
        if answer.status != "invalid":
            for person in persons[request]:
                want[person, hashlib.sha256(keys[request].encode()).hexdigest()].append(answer)
    found = jobs.person_access_report_job(spark, tables).collect()
    assert {(r.person_id, r.client): (r.lookups, r.disclosed, r.first_at, r.last_at) for r in found} == {
        key: (len(rows), sum(r.status == "positive" for r in rows),
              min(r.requested_at for r in rows), max(r.requested_at for r in rows))
        for key, rows in want.items()
    }
    assert len(found) == len(want)


def test_changed_answers_are_those_a_written_load_changes(spark, data_root):
    tables = str(data_root / "sf0.01")
    before = {r.request_id: r for r in jobs.lookup_batch_job(spark, tables).collect()}
    found = jobs.lookup_changes_job(spark, tables).collect()
    assert found and len({r.request_id for r in found}) == len(found)
    for row in found:
        old = before[row.request_id]
        assert (row.status_before, row.method_before, row.event_date_before) == (old.status, old.method, old.event_date)
        assert row.status_before not in ("invalid", "conflict")
        assert (row.status_before, row.status_after) != ("positive", "negative")


def test_equal_answers_are_no_change(spark):
    columns = "request_id bigint, requested_at timestamp, " + ", ".join(f"{f} string" for f in FIELDS)
    old = spark.createDataFrame([(1, None, "negative", None, None, None, None), (2, None, "positive", "m", "d", None, None)], columns)
    new = spark.createDataFrame([(1, None, "negative", None, None, None, None), (2, None, "positive", "m", "d", "s", "7")], columns)
    assert [r.request_id for r in jobs.insight.changed_answers(old, new).collect()] == [2]

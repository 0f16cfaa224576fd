"""Reports on persons, clients and past answers equal plain-Python versions over the same tables."""

import datetime as dt
import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vigil import jobs, people_jobs
from vigil.operators.clients import client_reach, client_sessions, daily_reach
from vigil.operators.identity import near_miss_lookups, one_error_apart
from vigil.sources.registry import Registry
from vigil.sources.tables import read_table

SCALES = ["sf0.01", "odd"]
RANK = {"notificacao_sinan": 0, "modelo_semantica_explicita": 1}
MINUTE = dt.timedelta(minutes=1)


class Tables:
    """The registry and the authorised, valid lookups of a folder as plain Python values."""

    def __init__(self, spark, folder):
        self.answers = {row.request_id: row for row in jobs.lookup_batch_job(spark, folder).collect()}
        self.pairs = {
            row.request_id: {(p.id_type, p.id_value) for p in row.identifiers if p.id_value}
            for row in jobs.parse_requests_job(spark, folder).collect()
            if row.request_id in self.answers and self.answers[row.request_id].status != "invalid"
        }
        log = read_table(spark, folder, "api_requests").select("request_id", "api_key").collect()
        self.clients = {row.request_id: hashlib.sha256(row.api_key.encode()).hexdigest() for row in log if row.api_key}
        self.owners, self.alerts = defaultdict(list), defaultdict(list)
        for row in read_table(spark, folder, "reg_identifiers").collect():
            self.owners[row.id_type, row.id_value].append((row.created_at, row.person_id))
        for row in read_table(spark, folder, "reg_events").collect():
            if row.event_type == "violencia" and row.raises_alert and row.method not in (None, "n_a"):
                self.alerts[row.person_id].append(row)

    def persons(self, request, at=dt.datetime.max):
        return {person for pair in self.pairs[request] for known, person in self.owners[pair] if known <= at}

    def answer(self, request, at):
        """Status, method, date, system and record of a valid request's answer at a moment."""
        persons = self.persons(request, at)
        if len(persons) > 1:
            return "conflict", None, None, None, None
        known = [e for person in persons for e in self.alerts[person] if e.created_at <= at]
        if not known:
            return "negative", None, None, None, None
        known.sort(key=lambda e: (e.source_system is None, e.source_system or ""))
        known.sort(key=lambda e: (e.source_record_id is not None, e.source_record_id or ""), reverse=True)
        known.sort(key=lambda e: e.event_date, reverse=True)
        best = min(known, key=lambda e: RANK.get(e.method, 2))
        return "positive", best.method, str(best.event_date), best.source_system, best.source_record_id


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark, data_root):
    folder = str(data_root / request.param)
    return folder, Tables(spark, folder)


def test_answers_at_request_time(spark, case):
    folder, tables = case
    rows = people_jobs.answers_at_request_time_job(spark, folder).collect()
    assert sorted(row.request_id for row in rows) == sorted(tables.answers)
    for row in rows:
        now = tables.answers[row.request_id]
        found = (row.status, row.method, row.event_date, row.source_system, row.source_record_id)
        if now.status == "invalid":
            assert found == ("invalid", None, None, None, None) and row.related is None and not row.differs
        else:
            assert found == tables.answer(row.request_id, row.requested_at)
            today = (now.status, now.method, now.event_date, now.source_system, now.source_record_id)
            assert row.differs == (found != today)


def test_late_alerts(spark, case):
    folder, tables = case
    want = {}
    for request, pairs in tables.pairs.items():
        at = tables.answers[request].requested_at
        if tables.answer(request, at)[0] != "negative":
            continue
        moments = {known for pair in pairs for known, _ in tables.owners[pair]}
        moments |= {event.created_at for person in tables.persons(request) for event in tables.alerts[person]}
        for moment in sorted(m for m in moments if at < m <= at + dt.timedelta(days=30)):
            status, method, date, *_ = tables.answer(request, moment)
            if status == "positive":
                want[request] = (tables.clients[request], at, moment, method, date)
                break
    rows = people_jobs.late_alerts_job(spark, folder).collect()
    assert {r.request_id: (r.client, r.requested_at, r.alert_at, r.method, str(r.event_date)) for r in rows} == want
    assert len(rows) == len(want)


def test_client_sessions(spark, case):
    folder, tables = case
    by_client, want = defaultdict(list), set()
    for request in tables.pairs:
        by_client[tables.clients[request]].append((tables.answers[request].requested_at, request))
    for client, requests in by_client.items():
        session = []
        for at, request in [*sorted(requests), (dt.datetime.max, None)]:
            if session and at - session[-1][0] >= 10 * MINUTE:
                persons = set().union(*(tables.persons(r) for _, r in session))
                positives = sum(tables.answers[r].status == "positive" for _, r in session)
                want.add((client, session[0][0], session[-1][0], len(session), len(persons), positives))
                session = []
            session.append((at, request))
    rows = people_jobs.client_sessions_job(spark, folder).collect()
    found = {(r.client, r.started_at, r.ended_at, r.lookups, r.persons, r.positives) for r in rows}
    assert found == want and len(rows) == len(want)


def test_client_reach(spark, case):
    folder, tables = case
    lookups, persons = defaultdict(int), defaultdict(set)
    for request in tables.pairs:
        day = tables.answers[request].requested_at.date()
        starts = {"day": day, "week": day - dt.timedelta(days=day.weekday()), "month": day.replace(day=1)}
        for period in starts.items():
            lookups[tables.clients[request], *period] += 1
            persons[tables.clients[request], *period] |= tables.persons(request)
    rows = {(r.client, r.period, r.period_start): r for r in people_jobs.client_reach_job(spark, folder).collect()}
    assert {key: row.lookups for key, row in rows.items()} == lookups
    assert all(abs(row.persons - len(persons[key])) <= 0.05 * len(persons[key]) for key, row in rows.items())


def test_duplicate_person_groups(spark, case):
    folder, tables = case
    holders = defaultdict(set)
    for (kind, value), owners in tables.owners.items():
        holders[kind, value] |= {person for _, person in owners}
    rows = read_table(spark, folder, "result_rows")
    for row, value in zip(
        jobs.staging.filter_loadable_rows(rows).collect(),
        jobs.staging.normalize_identifiers(jobs.staging.filter_loadable_rows(rows)).collect(), strict=True,
    ):
        holders[value.id_type, value.id_value].add(row.id_pessoa)
    group = {person: {person} for own in holders.values() for person in own}
    for (_, value), own in holders.items():
        if value:
            merged = set().union(*(group[person] for person in own))
            group.update(dict.fromkeys(merged, merged))
    found = people_jobs.duplicate_person_groups_job(spark, folder).collect()
    want = {p: (min(own), len(own), bool(tables.alerts[p])) for p, own in group.items() if len(own) > 1}
    assert {row.person_id: (row.group_id, row.group_size, row.has_alert) for row in found} == want
    assert len(found) == len(want)


def test_sessions_over_full_hours(spark):
    start = dt.datetime(2026, 3, 1, 10, 55)
    minutes = [0, 4, 9, 18.9, 28.9, 100, 109.99, 119, 128, 137, 146, 155, 164, 173, 182, 191, 3000]
    rows = [(k, "c", start + m * MINUTE, [k % 3], False) for k, m in enumerate(minutes)]
    rows += [(99, "d", start, [], True), (98, "d", start, [], True)]
    lookups = spark.createDataFrame(
        rows, "request_id long, client string, received_at timestamp, person_ids array<long>, positive boolean"
    )
    found = sorted((r.client, (r.started_at - start) / MINUTE, r.lookups, r.persons) for r in client_sessions(lookups).collect())
    assert [(c, round(m, 2), n, p) for c, m, n, p in found] == [
        ("c", 0, 4, 3), ("c", 28.9, 1, 1), ("c", 100, 11, 3), ("c", 3000, 1, 1), ("d", 0, 2, 0)
    ]


def test_reach_of_many_persons_is_close(spark):
    at = dt.datetime(2026, 3, 1)
    lookups = spark.range(60_000).selectExpr(
        "id as request_id", "'c' as client", f"timestamp'{at}' + make_interval(0, 0, 0, int(id % 20)) as received_at",
        "array(id % 25000) as person_ids",
    )
    month = client_reach(daily_reach(lookups)).where("period = 'month'").first()
    assert month.lookups == 60_000 and abs(month.persons - 25_000) < 1250


def test_one_error_apart(spark):
    pairs = [
        ("123", "124", True), ("123", "1234", True), ("123", "23", True), ("123", "213", True), ("123", "132", True),
        ("123", "123", False), ("123", "321", False), ("1", "2", True), ("1", "", True), ("12", "21", True),
        ("1234", "2143", False), ("112", "121", True), ("é1", "1é", True), ("12", "3412", False),
    ]
    found = spark.createDataFrame(pairs, "a string, b string, want boolean").select("want", one_error_apart(F.col("a"), F.col("b")).alias("got"))
    assert all(row.want == row.got for row in found.collect())


def test_near_misses_of_unmatched_lookups(spark):
    # The identifiers are made up for the test.
    at = dt.datetime(2026, 3, 1)
    registry = Registry(
        spark.createDataFrame(
            [(1, "cpf", "11122233344", at), (2, "cpf", "11122233345", at), (3, "cns", "11122233344", at), (4, "cpf", "", at)],
            "person_id long, id_type string, id_value string, created_at timestamp",
        ),
        spark.createDataFrame(
            [(2, "violencia", "notificacao_sinan", at.date(), None, None, True, at)],
            "person_id long, event_type string, method string, event_date date, source_system string, "
            "source_record_id string, raises_alert boolean, created_at timestamp",
        ),
    )
    asked = {
        1: [("cpf", "1112223334")], 2: [("cpf", "11122233344")], 3: [("cpf", "11122233354"), ("cpf", "11122233354")],
        4: [("cns", "9" * 5000), ("cns", "11122233434")], 5: [("cpf", ""), ("rg", "1112223334")],
    }
    parsed = spark.createDataFrame(
        [(k, "violencia", True, pairs) for k, pairs in asked.items()],
        "request_id long, event_type string, parsed boolean, identifiers array<struct<id_type: string, id_value: string>>",
    )
    assert sorted(map(tuple, near_miss_lookups(parsed, registry).collect())) == [
        (1, "cpf", "1112223334", "11122233344", False), (1, "cpf", "1112223334", "11122233345", True),
        (3, "cpf", "11122233354", "11122233344", False), (3, "cpf", "11122233354", "11122233345", True),
        (4, "cns", "11122233434", "11122233344", False),
    ]

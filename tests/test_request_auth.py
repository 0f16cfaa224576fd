"""Request authentication, rule by rule, on requests made up for these tests."""

import datetime as dt
import hashlib
import hmac
from dataclasses import replace

import pytest

from vigil.operators.request_auth import AuthPolicy, audit_request_auth, flag_stale_requests, sign_requests

# Keys, secret and origins are made up for these tests.
POLICY = AuthPolicy(api_keys=("larch-40", "alder-77"), secret="made-up pepper", tolerance_seconds=45,
                    check_origin=True, allowed_origins=("https://clinic.example",), require_hmac=True)
ARRIVED = 1_790_000_000
COLUMNS = {"request_id": "bigint", "received_at": "timestamp", "method": "string", "path": "string", "query": "string",
           "body": "binary", "origin": "string", "api_key": "string", "timestamp_header": "string", "signature": "string"}


def request(**changes):
    """A request that passes every rule, but for the changes; it is signed after them unless they sign it."""
    row = {"request_id": 1, "received_at": dt.datetime.fromtimestamp(ARRIVED, dt.timezone.utc), "method": "PUT",
           "path": "/v3/persons", "query": "page=2&size=9", "body": b"[4, 8]", "origin": "https://clinic.example",
           "api_key": "alder-77", "timestamp_header": str(ARRIVED - 7)} | changes
    if "signature" not in row:
        lines = [row["timestamp_header"] or "", row["method"], row["path"], row["query"] or "",
                 hashlib.sha256(row["body"]).hexdigest()]
        row["signature"] = hmac.new(POLICY.secret.encode(), "\n".join(lines).encode(), hashlib.sha256).hexdigest()
    return row


def table(spark, requests):
    rows = [tuple(r[c] for c in COLUMNS) for r in requests]
    return spark.createDataFrame(rows, ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items()))


PASSED = (True, None, None)
RULES = [
    ("all in order", {}, PASSED),
    ("no query", {"query": None}, PASSED),
    ("the other key", {"api_key": "larch-40"}, PASSED),
    ("no origin sent", {"origin": None}, PASSED),
    ("preflight", {"method": "OPTIONS", "origin": "https://else.example", "api_key": None}, PASSED),
    ("below an open path", {"path": "/docs/oauth", "api_key": None}, PASSED),
    ("only begins like an open path", {"path": "/docsearch", "api_key": None}, (False, 401, "Unauthorized")),
    ("foreign origin before wrong key", {"origin": "https://else.example", "api_key": "x"}, (False, 403, "Origin not allowed")),
    ("wrong key before bad time", {"api_key": "larch-4", "timestamp_header": "soon"}, (False, 401, "Unauthorized")),
    ("time in words", {"timestamp_header": "soon"}, (False, 401, "Missing/invalid X-Timestamp")),
    ("a second too old", {"timestamp_header": str(ARRIVED - 46)}, (False, 401, "Stale request")),
    ("time of thirty digits", {"timestamp_header": "7" * 30}, (False, 401, "Stale request")),
    ("unsigned", {"signature": ""}, (False, 401, "Missing signature/secret")),
    ("signed for another body", {"signature": request(body=b"[4, 9]")["signature"]}, (False, 401, "Invalid signature")),
]


def test_first_rule_that_applies_decides(spark):
    log = table(spark, [request(request_id=n, **changes) for n, (_, changes, _) in enumerate(RULES)])
    got = {r["request_id"]: (r["passed"], r["http_status"], r["detail"]) for r in audit_request_auth(log, POLICY).collect()}
    assert {RULES[n][0]: verdict for n, verdict in got.items()} == {name: verdict for name, _, verdict in RULES}


def test_signatures_can_be_switched_off(spark):
    log = table(spark, [request(timestamp_header=None, signature=None)])
    assert audit_request_auth(log, replace(POLICY, require_hmac=False)).first()["passed"]


@pytest.mark.parametrize("header, seconds", [
    ("\t-12 ", -12),
    ("+0000000000000000000009", 9),
    ("999999999999", 999999999999),
    ("1000000000999", 1000000000),
    ("9007199254740999", 9007199254740),
    ("12345678901234567890123", None),
    ("1e9", None),
    ("", None),
    (None, None),
])
def test_header_as_seconds(spark, header, seconds):
    row = flag_stale_requests(table(spark, [request(timestamp_header=header, signature="")]), 45).first()
    if header and len(header) == 23 and header.isdigit():  # more seconds than 64 bits hold
        assert row["ts_seconds"] == 2**63 - 1 and row["stale"]
    else:
        assert row["ts_seconds"] == seconds


def test_extreme_headers_are_stale(spark):
    log = table(spark, [request(request_id=n, timestamp_header=h, signature="") for n, h in enumerate(["-" + "9" * 18, "-" + "9" * 50, "9" * 50])])
    assert all(r["stale"] for r in flag_stale_requests(log, 45).collect())


def test_gap_equal_to_the_tolerance_is_fresh(spark):
    log = table(spark, [request(request_id=gap, timestamp_header=str(ARRIVED + gap)) for gap in (-46, -45, 45, 46)])
    assert {r["request_id"]: r["stale"] for r in flag_stale_requests(log, 45).collect()} == {-46: True, -45: False, 45: False, 46: True}


def test_expected_signature_is_that_of_the_standard_library(spark):
    got = sign_requests(table(spark, [request()]), POLICY.secret).first()
    assert got["body_sha256"] == hashlib.sha256(b"[4, 8]").hexdigest()
    assert got["expected_signature"] == request()["signature"] and got["matches"]


def test_repeated_delivery_gives_one_verdict(spark):
    assert audit_request_auth(table(spark, [request(), request(), request(request_id=2)]), POLICY).count() == 2

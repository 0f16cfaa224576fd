"""The lookup and request audit jobs against plain-Python versions."""

import pytest

import bruteforce as bf
from vigil import jobs

POLICY = jobs.service_policy()


def _args():
    return POLICY.api_keys, POLICY.secret, POLICY.tolerance_seconds, POLICY.allowed_origins


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_request_auth_matches_python(spark, data_root, scale):
    folder = data_root / scale
    got = {r["request_id"]: (r["passed"], r["http_status"], r["detail"])
           for r in jobs.audit_request_auth_job(spark, str(folder)).collect()}
    want = {r["request_id"]: bf.verdict(r, *_args()) for r in bf.distinct_requests(folder)}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sign_requests_matches_python(spark, data_root, scale):
    folder = data_root / scale
    got = {r["request_id"]: (r["body_sha256"], r["expected_signature"], r["matches"])
           for r in jobs.sign_requests_job(spark, str(folder)).collect()}
    want = {}
    for r in bf.distinct_requests(folder):
        ts = bf.ts_seconds(r["timestamp_header"])
        expected = bf.expected_signature(POLICY.secret, r, ts) if ts is not None else None
        matches = bool(r["signature"]) and expected is not None and r["signature"] == expected
        import hashlib
        want[r["request_id"]] = (hashlib.sha256(r["body"]).hexdigest(), expected, matches)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lookup_batch_matches_python(spark, data_root, scale):
    folder = data_root / scale
    got = {r["request_id"]: (r["status"], r["related"], r["method"], r["event_date"], r["source_system"],
                             r["source_record_id"])
           for r in jobs._answers(spark, str(folder)).collect()}
    want = bf.lookup(folder, *_args())
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lookup_from_index_matches_python(spark, data_root, scale):
    folder = data_root / scale
    df = jobs.lookup_from_index_job(spark, str(folder))
    got = {r["request_id"]: (r["status"], r["related"], r["method"], r["event_date"], r["source_system"],
                             r["source_record_id"])
           for r in df.collect()}
    assert df.count() == len(got)
    assert got == bf.lookup(folder, *_args())

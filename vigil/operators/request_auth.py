"""Offline audit of the API's request authentication rules over a request log.

Each logged request gets the verdict the API's gate would give it: the
timestamp header normalised to seconds, the expected HMAC signature, then
the first rule that applies.  All of it is column arithmetic, so a log of
any size is audited in one scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.crypto import hmac_sha256_hex, sha256_hex
from vigil.functions.text import integer_text

# Paths that need no credentials: each one and anything below it.
EXEMPT_PATHS = ("/health", "/docs", "/openapi.json", "/redoc")
MILLIS_DIGITS = 13
LAST_SECOND = 2**63 - 1
FIRST_SECOND = -9 * 10**18  # leaves room to take the gap to any present time


@dataclass(frozen=True)
class AuthPolicy:
    api_keys: tuple[str, ...] = ()
    secret: str = ""
    tolerance_seconds: int = 300
    check_origin: bool = True
    allowed_origins: tuple[str, ...] = ()
    require_hmac: bool = True
    exempt_paths: tuple[str, ...] = field(default=EXEMPT_PATHS)


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per ``request_id``; repeated deliveries are copies."""
    return log.dropDuplicates(["request_id"])


def ts_seconds(header: Column) -> Column:
    """Header as an integer; values >= 10^12 are milliseconds, floored to seconds.

    Seconds that 64 bits cannot hold become the first or last second, which is
    as stale as they are.
    """
    value = integer_text(header)
    seconds = F.regexp_replace(value, f"^([0-9]{{{MILLIS_DIGITS - 3},}})[0-9]{{3}}$", "$1")
    beyond = F.when(seconds.startswith("-"), F.lit(FIRST_SECOND)).otherwise(F.lit(LAST_SECOND))
    return F.when(value.isNotNull(), F.greatest(F.coalesce(seconds.try_cast("bigint"), beyond), F.lit(FIRST_SECOND)))


def flag_stale_requests(log: DataFrame, tolerance_seconds: int = 300) -> DataFrame:
    ts = ts_seconds(F.col("timestamp_header"))
    now = F.unix_seconds(F.col("received_at"))
    gap = F.abs(now - ts)
    return distinct_requests(log).select(
        "request_id",
        ts.alias("ts_seconds"),
        now.alias("now_seconds"),
        gap.alias("gap_seconds"),
        (gap > tolerance_seconds).alias("stale"),
    )


def signing_string(ts: Column) -> Column:
    """Seconds, upper-cased method, path, raw query and body hash, one per line."""
    return F.concat_ws(
        "\n", ts.cast("string"), F.upper(F.col("method")), F.col("path"),
        F.coalesce(F.col("query"), F.lit("")), sha256_hex(F.col("body")),
    )


def expected_signature(secret: str, ts: Column) -> Column:
    return F.when(ts.isNotNull(), hmac_sha256_hex(secret, signing_string(ts)))


def signature_matches(sent: Column, expected: Column) -> Column:
    return F.coalesce((sent == expected) & (sent != ""), F.lit(False))


def sign_requests(log: DataFrame, secret: str) -> DataFrame:
    ts = ts_seconds(F.col("timestamp_header"))
    expected = expected_signature(secret, ts)
    return distinct_requests(log).select(
        "request_id",
        sha256_hex(F.col("body")).alias("body_sha256"),
        expected.alias("expected_signature"),
        signature_matches(F.col("signature"), expected).alias("matches"),
    )


def _present(col: Column) -> Column:
    return col.isNotNull() & (col != "")


def verdict(policy: AuthPolicy) -> Column:
    """``struct(passed, http_status, detail)`` from the first rule that applies."""
    path = F.col("path")
    exempt = F.lit(False)
    for p in policy.exempt_paths:
        exempt = exempt | (path == p) | path.startswith(p + "/")
    ts = ts_seconds(F.col("timestamp_header"))
    stale = F.abs(F.unix_seconds(F.col("received_at")) - ts) > policy.tolerance_seconds
    origin_denied = F.lit(False)
    if policy.check_origin and policy.allowed_origins:
        origin_denied = _present(F.col("origin")) & ~F.col("origin").isin(*policy.allowed_origins)
    key_ok = _present(F.col("api_key")) & F.col("api_key").isin(*policy.api_keys) if policy.api_keys else F.lit(False)
    matches = signature_matches(F.col("signature"), expected_signature(policy.secret, ts))

    def deny(status: int, detail: str) -> Column:
        return F.struct(F.lit(False).alias("passed"), F.lit(status).alias("http_status"),
                        F.lit(detail).alias("detail"))

    ok = F.struct(F.lit(True).alias("passed"), F.lit(None).cast("int").alias("http_status"),
                  F.lit(None).cast("string").alias("detail"))
    chain = (
        F.when(F.col("method") == "OPTIONS", ok)
        .when(exempt, ok)
        .when(origin_denied, deny(403, "Origin not allowed"))
        .when(~key_ok, deny(401, "Unauthorized"))
    )
    if not policy.require_hmac:
        return chain.otherwise(ok)
    return (
        chain.when(ts.isNull(), deny(401, "Missing/invalid X-Timestamp"))
        .when(stale, deny(401, "Stale request"))
        .when(~_present(F.col("signature")) | F.lit(policy.secret == ""), deny(401, "Missing signature/secret"))
        .when(~matches, deny(401, "Invalid signature"))
        .otherwise(ok)
    )


def audit_request_auth(log: DataFrame, policy: AuthPolicy) -> DataFrame:
    return distinct_requests(log).select("request_id", verdict(policy).alias("v")).select(
        "request_id", "v.passed", "v.http_status", "v.detail"
    )

"""Batch lookups: every authorised lookup request in a log gets one answer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vigil.operators.lookup import answer_from_index, answer_requests, lookup_requests, parse_lookup_rows
from vigil.operators.request_auth import AuthPolicy, verdict
from vigil.schemas import VIOLENCE
from vigil.sources.registry import Registry


def authorised(log: DataFrame, policy: AuthPolicy) -> DataFrame:
    """Lookup requests, once each, that pass the authentication rules.

    The verdict is a per-row expression, so it filters the deduplicated
    lookup rows directly instead of joining the log with its own audit.
    """
    return lookup_requests(log).filter(verdict(policy)["passed"])


def lookup_batch(
    log: DataFrame,
    registry: Registry,
    policy: AuthPolicy,
    event_types=(VIOLENCE,),
    max_ids: int = 10,
) -> DataFrame:
    """Parse, validate, resolve and answer; exactly one row per lookup request."""
    parsed = parse_lookup_rows(authorised(log, policy))
    return answer_requests(parsed, registry.identifiers, registry.events, event_types, max_ids)


def lookup_from_index(
    log: DataFrame,
    index: DataFrame,
    policy: AuthPolicy,
    event_type: str = VIOLENCE,
    max_ids: int = 10,
) -> DataFrame:
    """``lookup_batch`` answered from a stored ``identifier_alert_index``.

    The index is built once per registry state; each later batch of
    requests then costs one join with it instead of two joins, a window
    and a registry scan.
    """
    parsed = parse_lookup_rows(authorised(log, policy))
    return answer_from_index(parsed, index, event_type, max_ids)

"""Plain-Python versions of the request audit and the lookup, row by row.

They follow the rules as stated, with the standard library's hmac, hashlib
and json, to check the Spark plans on small tables.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import re
import unicodedata
from datetime import timezone

import pyarrow.parquet as pq

EXEMPT = ("/health", "/docs", "/openapi.json", "/redoc")
PREFIX = "/api/v1/relacao/"
METHOD_RANK = {"notificacao_sinan": 0, "modelo_semantica_explicita": 1}


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct_requests(folder):
    seen = {}
    for r in rows(folder, "api_requests"):
        seen.setdefault(r["request_id"], r)
    return list(seen.values())


def ts_seconds(header):
    if header is None:
        return None
    text = header.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value // 1000 if value >= 10**12 else value


def expected_signature(secret, r, ts):
    body_hash = hashlib.sha256(r["body"]).hexdigest()
    message = "\n".join([str(ts), r["method"].upper(), r["path"], r["query"] or "", body_hash])
    return hmac.new(secret.encode(), message.encode(), hashlib.sha256).hexdigest()


def verdict(r, keys, secret, tolerance, allowed):
    if r["method"] == "OPTIONS":
        return True, None, None
    if any(r["path"] == p or r["path"].startswith(p + "/") for p in EXEMPT):
        return True, None, None
    if r["origin"] and allowed and r["origin"] not in allowed:
        return False, 403, "Origin not allowed"
    if not r["api_key"] or r["api_key"] not in keys:
        return False, 401, "Unauthorized"
    ts = ts_seconds(r["timestamp_header"])
    if ts is None:
        return False, 401, "Missing/invalid X-Timestamp"
    now = int(r["received_at"].replace(tzinfo=timezone.utc).timestamp() // 1)
    if abs(now - ts) > tolerance:
        return False, 401, "Stale request"
    if not r["signature"] or not secret:
        return False, 401, "Missing signature/secret"
    if r["signature"] != expected_signature(secret, r, ts):
        return False, 401, "Invalid signature"
    return True, None, None


def normalise(kind, value):
    if kind in ("cpf", "cns"):
        return "".join(ch for ch in value if unicodedata.category(ch) == "Nd")
    return value.strip()


def parse(body):
    try:
        doc = json.loads(body.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("identificadores"), list):
        return None
    pairs = []
    for item in doc["identificadores"]:
        if not isinstance(item, dict) or not isinstance(item.get("tipo"), str) or not isinstance(item.get("valor"), str):
            return None
        pairs.append((item["tipo"], normalise(item["tipo"], item["valor"])))
    return pairs


def best_alerts(folder):
    best = {}
    for e in rows(folder, "reg_events"):
        if e["event_type"] != "violencia" or e["raises_alert"] is not True or e["method"] in (None, "n_a"):
            continue
        key = (
            METHOD_RANK.get(e["method"], 2),
            -e["event_date"].toordinal(),
            (0, tuple(-ord(c) for c in e["source_record_id"])) if e["source_record_id"] is not None else (1,),
            (0, e["source_system"]) if e["source_system"] is not None else (1,),
        )
        if e["person_id"] not in best or key < best[e["person_id"]][0]:
            best[e["person_id"]] = (key, e)
    return {p: e for p, (_, e) in best.items()}


def lookup(folder, keys, secret, tolerance, allowed):
    owners = {}
    for i in rows(folder, "reg_identifiers"):
        if i["id_value"] != "":
            owners.setdefault((i["id_type"], i["id_value"]), set()).add(i["person_id"])
    best = best_alerts(folder)
    answers = {}
    for r in distinct_requests(folder):
        if r["method"] != "POST" or not r["path"].startswith(PREFIX):
            continue
        if not verdict(r, keys, secret, tolerance, allowed)[0]:
            continue
        event_type = r["path"][len(PREFIX):]
        pairs = parse(r["body"])
        if event_type != "violencia" or pairs is None or not 1 <= len(pairs) <= 10:
            answers[r["request_id"]] = ("invalid", None, None, None, None, None)
            continue
        persons = set()
        for pair in pairs:
            if pair[1] != "":
                persons |= owners.get(pair, set())
        if len(persons) > 1:
            answers[r["request_id"]] = ("conflict", None, None, None, None, None)
        elif len(persons) == 1 and next(iter(persons)) in best:
            e = best[next(iter(persons))]
            answers[r["request_id"]] = ("positive", True, e["method"], e["event_date"].isoformat(),
                                        e["source_system"], e["source_record_id"])
        else:
            answers[r["request_id"]] = ("negative", False, None, None, None, None)
    return answers

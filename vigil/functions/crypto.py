"""SHA-256 and HMAC-SHA256 (RFC 2104) from Spark's built-in ``sha2``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64  # SHA-256 block size in bytes


def sha256_hex(data: Column) -> Column:
    """Lower-case hex SHA-256 of a binary or string column."""
    return F.sha2(data, 256)


def _padded_key(secret: bytes) -> bytes:
    if len(secret) > _BLOCK:
        secret = hashlib.sha256(secret).digest()
    return secret.ljust(_BLOCK, b"\0")


def hmac_sha256_hex(secret: str, message: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 bytes of ``message``.

    The two pads derived from the secret are literals of the plan, and the
    secret can be worked out from them: show such plans and their event logs
    only to those who may know it.
    """
    key = _padded_key(secret.encode("utf-8"))
    inner_pad = bytes(b ^ 0x36 for b in key)
    outer_pad = bytes(b ^ 0x5C for b in key)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer_pad), inner), 256)

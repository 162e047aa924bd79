"""Keyed one-way pseudonyms: prefix + first 16 hex digits of HMAC-SHA256.

Spark has no HMAC function, and building one from ``sha2`` over padded key
literals would print the key pads in every query plan and event log. The key is
therefore captured in an Arrow-batched pandas UDF closure: it travels to the
executors inside the pickled function, never as a plan literal. The key is
drawn once on the driver, so task retries produce the same pseudonyms.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

KEY_BYTES = 32
HEX_DIGITS = 16


def new_key() -> bytes:
    """A fresh random key for one anonymisation run."""
    return secrets.token_bytes(KEY_BYTES)


def pseudonym_value(key: bytes, prefix: str, value: str | None) -> str | None:
    """Plain-Python twin of :func:`pseudonym`, for checks and small lookups."""
    if value is None or value == "":
        return None
    digest = hmac.new(key, value.encode("utf-8"), hashlib.sha256).hexdigest()
    return prefix + digest[:HEX_DIGITS]


def pseudonym(c, key: bytes, prefix: str) -> Column:
    """Column of pseudonyms of ``c``; null or empty input gives null."""
    if not isinstance(key, (bytes, bytearray)) or len(key) == 0:
        raise ValueError("pseudonym key must be non-empty bytes")
    secret = bytes(key)

    @pandas_udf("string")
    def keyed_pseudonym(values: pd.Series) -> pd.Series:
        out = [None] * len(values)
        for i, v in enumerate(values):
            if v is not None and v == v and v != "":
                out[i] = prefix + hmac.new(secret, v.encode("utf-8"),
                                           hashlib.sha256).hexdigest()[:HEX_DIGITS]
        return pd.Series(out, dtype=object)

    col = F.col(c) if isinstance(c, str) else c
    return keyed_pseudonym(col)

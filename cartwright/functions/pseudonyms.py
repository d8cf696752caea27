"""Tokens that stand for keys and can't be traced back without a secret."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def key_token(key: Column, secret: str) -> Column:
    """A token (HMAC-SHA-256 in hex) for each key; equal keys have equal tokens and NULL stays NULL.

    A plain hash could be undone by hashing all possible keys. The secret prevents that. It travels inside the function and
    not as a literal, which query plans and event logs would show.
    """
    if not secret:
        raise ValueError("tokens need a secret")

    @F.pandas_udf("string")
    def token(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: hmac.digest(secret.encode(), k.encode(), "sha256").hex(), na_action="ignore")

    return token(key.cast("string"))

"""Signal history for outsiders: each device gets a new pseudonym every day."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.config import SECONDS_PER_DAY


def pseudonymous_history(history: DataFrame, secret: bytes) -> DataFrame:
    """(sniffer, pseudonym, power, time) of every row; nobody can follow a device from one UTC day to the next.

    A pseudonym is a keyed hash (HMAC-SHA-256, 128 bits) of day and device, so
    trying out all MACs finds nothing without the secret. The secret travels
    with the function's code and appears in no query plan or event log. Rows
    without a time form one day of their own; without a device, the pseudonym is NULL.
    """

    @F.pandas_udf("string")
    def pseudonym(client: pd.Series, day: pd.Series) -> pd.Series:
        def named(text: str) -> str:
            return hmac.new(secret, text.encode(), hashlib.sha256).hexdigest()[:32]

        # A device is heard many times a day, so each distinct pair is hashed once per batch.
        pairs = (day + "|" + client).astype("object")
        return pairs.map({pair: named(pair) for pair in pairs.dropna().unique()}).where(client.notna(), None)

    day = F.coalesce(F.floor(F.col("time") / SECONDS_PER_DAY).cast("string"), F.lit(""))
    return history.select("sniffer", pseudonym("client", day).alias("pseudonym"), "power", "time")

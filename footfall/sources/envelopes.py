"""Landed HTTP bodies: validation and flattening into typed sightings.

A gateway answers a poll with one JSON document ``{"client": [...], "power":
[...]}``: the roster (devices present now) and signal samples. A body is
usable when it is a JSON object whose ``client`` and ``power`` fields are both
arrays. Bodies are parsed once into Spark's VARIANT type; no schema is
inferred, and every check below is a native expression.

Element fields convert as declared: ``sniffer`` and ``power`` to INT, ``time``
to BIGINT, from a JSON whole number or a string holding one (anything else is
NULL); ``client`` keeps a JSON string exactly as written. Extra fields are
dropped and elements that are not objects are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEEDS = ("client", "power")

SIGHTING_SCHEMA = T.StructType(
    [
        T.StructField("sniffer", T.IntegerType()),
        T.StructField("client", T.StringType()),
        T.StructField("power", T.IntegerType()),
        T.StructField("time", T.LongType()),
    ]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("gateway_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

REASONS = ("empty", "malformed", "not_object", "missing_array", "not_array")

_WHOLE_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def parse_envelopes(payloads: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``reason`` (NULL for usable bodies) and the two arrays ``_client`` and ``_power``.

    reason is the first that applies: empty (NULL or only white space),
    malformed (not JSON), not_object, missing_array (a field absent),
    not_array (a field present but not an array).
    """
    # The parser ignores text after a document. So a body is parsed as the first element of an array
    # that ends in its own hash; only a body that is one whole document leaves the hash in second place.
    mark = F.xxhash64(body)
    pair = _as_array(F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(","), mark.cast("string"), F.lit("]"))))
    blank = F.col(body).rlike(r"^\s*$")
    # One row from an array of one: filters stay above it, so each body is parsed once.
    parsed = payloads.select("*", F.inline(F.array(F.struct(F.when(~blank, pair).alias("_pair")))))
    whole = (F.size("_pair") == 2) & (F.try_variant_get(F.get("_pair", F.lit(1)), "$", "long") == mark)
    parsed = parsed.withColumn("_doc", F.when(whole, F.get("_pair", F.lit(0))))
    parsed = parsed.withColumn("_obj", _as_object(F.col("_doc")))
    has_c = F.map_contains_key("_obj", "client")
    has_p = F.map_contains_key("_obj", "power")
    arr_c = _as_array(F.col("_obj")["client"])
    arr_p = _as_array(F.col("_obj")["power"])
    reason = (
        F.when(F.col(body).isNull() | blank, F.lit("empty"))
        .when(F.col("_doc").isNull(), F.lit("malformed"))
        .when(F.col("_obj").isNull(), F.lit("not_object"))
        .when(~has_c | ~has_p, F.lit("missing_array"))
        .when(arr_c.isNull() | arr_p.isNull(), F.lit("not_array"))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("_client", F.when(F.col("reason").isNull(), arr_c))
        .withColumn("_power", F.when(F.col("reason").isNull(), arr_p))
        .drop("_pair", "_doc", "_obj")
    )


def envelope_summary(payloads: DataFrame) -> DataFrame:
    """Per payload row: valid, and the lengths of both arrays (NULL when invalid)."""
    return parse_envelopes(payloads).select(
        "payload_id",
        F.col("reason").isNull().alias("valid"),
        F.size("_client").cast("int").alias("n_client"),
        F.size("_power").cast("int").alias("n_power"),
    ).withColumn("n_client", F.when(F.col("valid"), F.col("n_client"))).withColumn(
        "n_power", F.when(F.col("valid"), F.col("n_power"))
    )


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _whole(v: Column, sql_type: str) -> Column:
    kind = _kind(v)
    return (
        F.when(kind.isin(*_WHOLE_KINDS), F.try_variant_get(v, "$", sql_type))
        .when(kind == "STRING", F.try_variant_get(v, "$", "string").try_cast(sql_type))
        .cast(sql_type)
    )


def _text(v: Column) -> Column:
    return F.when(_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def typed_sighting(element: Column) -> list[Column]:
    """The four sighting fields of one element map, converted as declared."""
    return [
        _whole(element["sniffer"], "int").alias("sniffer"),
        _text(element["client"]).alias("client"),
        _whole(element["power"], "int").alias("power"),
        _whole(element["time"], "bigint").alias("time"),
    ]


def flatten_feed(parsed: DataFrame, feed: str, keep: list[str]) -> DataFrame:
    """One row per object element of a feed's array, with its 0-based position ``element_no``."""
    if feed not in FEEDS:
        raise ValueError(f"feed must be one of {FEEDS}")
    exploded = parsed.where(F.col("reason").isNull()).select(
        *keep, F.posexplode(f"_{feed}").alias("element_no", "_e")
    )
    objects = exploded.withColumn("_m", _as_object(F.col("_e"))).where(F.col("_m").isNotNull())
    return objects.select(*keep, F.col("element_no").cast("int").alias("element_no"), *typed_sighting(F.col("_m")))


def extract_feed(payloads: DataFrame, feed: str) -> DataFrame:
    """payload_id, element_no and the typed sighting of every element of one feed."""
    return flatten_feed(parse_envelopes(payloads), feed, ["payload_id"])


def all_elements(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Both feeds of every usable body that ``parse_envelopes`` has read, as one frame with a ``feed`` column."""
    keep = list(keep or ["payload_id", "fetched_at"])
    parsed = parsed.where(F.col("reason").isNull())
    feeds = F.array(
        F.struct(F.lit("client").alias("feed"), F.col("_client").alias("arr")),
        F.struct(F.lit("power").alias("feed"), F.col("_power").alias("arr")),
    )
    per_feed = parsed.select(*keep, F.inline(feeds))
    exploded = per_feed.select(*keep, "feed", F.posexplode("arr").alias("element_no", "_e"))
    objects = exploded.withColumn("_m", _as_object(F.col("_e"))).where(F.col("_m").isNotNull())
    return objects.select(
        *keep, "feed", F.col("element_no").cast("int").alias("element_no"), *typed_sighting(F.col("_m"))
    )


def quarantined(payloads: DataFrame) -> DataFrame:
    """Payload rows whose body cannot be used, with the reason and the raw body."""
    return parse_envelopes(payloads).where(F.col("reason").isNotNull()).drop("_client", "_power")

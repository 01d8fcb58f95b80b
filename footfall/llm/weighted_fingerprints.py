"""Document fingerprints by consistent weighted sampling.

The terms of a document are its words, weighted by how often they occur. Each of
``SAMPLES`` draws picks one term and a level of its weight, with gamma-distributed
values that depend on the term and the draw alone. Two documents agree in a draw
with a probability equal to their generalised Jaccard similarity (the sum of the
smaller weights over the sum of the larger ones). All steps are DataFrame
operations.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.tables import stored

SAMPLES = 32
SEPARATORS = r"[\x20\x09-\x0D]+"
BUCKETS = 4096


def _uniform(bits: Column, shift: int) -> Column:
    """Sixteen of 64 random bits as a number between 0 and 1."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(65535)) + 0.5) / 65536


def _sample(draw: int) -> Column:
    """A term's value in one draw: its rank in the upper bits, what identifies it in the lower 16."""
    a, b = F.xxhash64("term", F.lit(draw)), F.xxhash64("term", F.lit(-1 - draw))
    rate = -F.log(_uniform(a, 0) * _uniform(a, 16))
    scale = F.log(-F.log(_uniform(a, 32) * _uniform(a, 48)))
    offset = _uniform(b, 16)
    level = F.floor(F.col("log_weight") / rate + offset)
    rank = scale - rate * (level - offset + 1)
    label = (b.bitwiseAND(F.lit(65535)) + level * 40503).bitwiseAND(F.lit(65535))
    ordered = ((F.greatest(rank, F.lit(-64.0)) + 64) * F.lit(float(1 << 39))).cast("long")
    return F.shiftleft(ordered, 16).bitwiseOR(label)


def fingerprints(texts: DataFrame, key: list[str], text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """The ``key`` columns and ``fingerprint`` for every row: four hexadecimal digits per draw.

    ``key`` must identify the rows. Equal texts have equal fingerprints; all texts
    without words (null included) share one.
    """
    words = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), SEPARATORS), lambda w: w != "")
    hashed = F.sort_array(F.transform(F.when(F.size(words) > 0, words).otherwise(F.array(F.lit(""))), lambda w: F.xxhash64(w)))
    # Generating one row from an array of one keeps the sorted words from being computed anew for each use.
    held = texts.select(*key, F.inline(F.array(F.struct(hashed.alias("w")))))
    size = F.size("w")
    begins = F.filter(F.sequence(F.lit(1), size), lambda i: (i == 1) | (F.get("w", i - 1) != F.get("w", i - 2)))
    held = held.select(*key, F.inline(F.array(F.struct("w", begins.alias("begins"), size.alias("size")))))
    terms = F.transform(
        "begins",
        lambda begin, i: F.struct(F.get("w", begin - 1).alias("term"), (F.coalesce(F.get("begins", i + 1), F.col("size") + 1) - begin).alias("weight")),
    )
    terms = held.select(*key, F.inline(terms)).withColumn("log_weight", F.log("weight"))
    least = terms.groupBy(*key).agg(*[F.min(_sample(k)).alias(f"s{k}") for k in range(samples)])
    digits = [F.lpad(F.lower(F.hex(F.col(f"s{k}").bitwiseAND(F.lit(65535)))), 4, "0") for k in range(samples)]
    return least.select(*key, F.concat(*digits).alias("fingerprint"))


def likeness(a: str, b: str, samples: int = SAMPLES) -> Column:
    """The part of the draws in which two fingerprints agree."""
    same = [(F.substring(a, 4 * k + 1, 4) == F.substring(b, 4 * k + 1, 4)).cast("int") for k in range(samples)]
    return sum(same[1:], same[0]) / F.lit(float(samples))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """(row, id, text, next_row, next_text): each document beside the next one by descending id.

    The first follows the last; null ids come last, and equal ids in the order of
    their texts' hashes. Documents are ordered within ranges of ids. The first
    document of each range also closes the range before it, so no task sorts
    more than one range. Ranges are cut by the ids' values as numbers; ids that
    are no numbers share one range.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("order", F.coalesce(F.col("id").try_cast("double"), F.lit(float("-inf"))))
    parts = [i / buckets for i in range(1, buckets)]
    cuts = docs.agg(F.percentile_approx(F.col(id_col).try_cast("double"), parts, 4 * buckets)).first()[0] or []
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) > 2:
        split = Bucketizer(splits=splits, inputCol="order", outputCol="range")
        rows = split.transform(rows)
    else:
        rows = rows.withColumn("range", F.lit(0.0))
    rows = rows.withColumn("range", F.col("range").cast("long")).withColumn("tie", F.xxhash64("text"))

    heads = rows.groupBy("range").agg(F.max(F.struct("order", "id", F.negate(F.col("tie").cast("decimal(20,0)")).alias("tie"))).alias("head"))
    turn = Window.orderBy(F.desc("range"))
    top = F.min("range").over(turn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.withColumn("closes", F.coalesce(F.lag("range").over(turn), top))
    heads = heads.select(F.col("range").alias("of"), F.col("head.id").alias("first"), (-F.col("head.tie")).cast("long").alias("first_tie"), "closes")

    # One row per range: its size is bounded by the fixed number of ranges.
    is_head = (F.col("range") == F.col("of")) & F.col("id").eqNullSafe(F.col("first")) & (F.col("tie") == F.col("first_tie"))
    marked = rows.join(F.broadcast(heads), is_head, "left")
    places = F.array(F.struct("range", F.lit(0).alias("guest")), F.struct(F.col("closes").alias("range"), F.lit(1).alias("guest")))
    places = F.filter(places, lambda p: p["range"].isNotNull())
    spread = marked.select("id", "text", "tie", F.col("range").alias("home"), F.inline(places))
    inside = Window.partitionBy("range").orderBy("guest", F.col("id").desc_nulls_last(), "tie")
    row = F.when(F.col("guest") == 0, F.shiftleft("range", 40) + F.row_number().over(inside)).otherwise(F.shiftleft("home", 40) + 1)
    placed = spread.withColumn("row", row)
    placed = placed.withColumn("next_row", F.lead("row").over(inside)).withColumn("next_text", F.lead("text").over(inside))
    return placed.where("guest = 0").select("row", "id", "text", "next_row", "next_text")


def edit_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of edited versions, and how alike they are.

    The edited text has the last half of its characters replaced by as many from
    the start of the next document (all, if it has fewer). Returns per row: the
    id, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    and the likeness to the edited text (``near_edited``) and to the next
    document (``near_next``). A null text counts as empty.
    """
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.char_length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    pairs = with_next(docs, id_col, text_col).withColumn("edited", edited)
    versions = F.array(F.struct(F.lit(0).alias("version"), F.col("text").alias("body")), F.struct(F.lit(1).alias("version"), F.col("edited").alias("body")))
    facts = ["row", "id", "next_row", "n_chars", "edited_sha256"]
    rows = pairs.select(
        "row", "id", "next_row", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), F.inline(versions)
    )
    marks = fingerprints(rows, [*facts, "version"], "body")
    of = {v: F.max(F.when(F.col("version") == v, F.col("fingerprint"))) for v in (0, 1)}
    marks = stored(marks.groupBy(*facts).agg(of[0].alias("fingerprint"), of[1].alias("edited_fingerprint")), "fingerprints")
    following = marks.select(F.col("row").alias("next_row"), F.col("fingerprint").alias("next_fingerprint"))
    return marks.join(following, "next_row").select(
        F.col("id").alias(id_col),
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )

"""Mix sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but at most
``max_epochs`` times its own size; what capped sources leave over is shared again
by weight until no source is above its cap. Documents then repeat a whole number
of times, and a seeded selection of them once more, so that each source comes
within about a hundredth of its target. All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: A document is large if it holds more than this part of its source, so a source has fewer than 64 of them.
LARGE_PART = 64
STRATA = 4096


def _stratum(draw: Column) -> Column:
    return F.pmod(F.shiftright(draw, 20), F.lit(STRATA)).cast("int")


def water_fill(sources: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Targets of all sources, one row per source: (key, source, source_size) in, plus ``target`` out.

    Sources in code point order, null last, take ``weights`` in turn. Sorted by
    the level at which they reach their caps, the capped sources come first, so
    running sums give the final level without iterating.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    rows = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_epochs)
    order = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everyone) * share
    rows = rows.withColumn("level", (total - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later))
    open_level = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "key", "level"))).over(everyone)
    return rows.withColumn("final", open_level["level"]).select(
        "key", "source", "source_size", F.least("cap", F.coalesce(F.col("final") * F.col("weight"), "cap")).alias("target")
    )


def _choose_large(goal: Column, whole: Column, large: Column) -> Column:
    """Fold over a source's large documents: take one if that brings the sum nearer its due part."""
    part = goal / whole

    def step(state: Column, doc: Column) -> Column:
        take = state["taken"] + doc["size"] / 2 <= part * (state["seen"] + doc["size"])
        return F.struct(
            (state["seen"] + doc["size"]).alias("seen"),
            F.when(take, state["taken"] + doc["size"]).otherwise(state["taken"]).alias("taken"),
            F.when(take, F.concat(state["draws"], F.array(doc["draw"]))).otherwise(state["draws"]).alias("draws"),
        )

    nothing = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("taken"), F.array().cast("array<long>").alias("draws"))
    return F.aggregate(F.sort_array(large), nothing, step)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 17,
    carry: Sequence[str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document: (document, size, source_size, target, copies).

    ``document`` is a struct of the ``carry`` columns (all by default). ``size``
    counts words (null text: 0); the mix holds ``share`` times the words of all
    documents. The same rows and seed give the same mix. A null source is a
    source of its own; repeated rows are separate documents.
    """
    keyed = docs.select(
        F.struct(*(carry or docs.columns)).alias("document"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("key"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_col), F.lit(seed)).alias("draw"),
    ).withColumn("stratum", _stratum(F.col("draw")))
    facts = stored(keyed.select("key", "source", "stratum", "draw", "size"), "mix-sizes")

    strata = facts.groupBy("key", "source", "stratum").agg(F.sum("size").alias("words"))
    sizes = strata.groupBy("key", "source").agg(F.sum("words").alias("source_size"))
    targets = water_fill(sizes, weights, share, max_epochs)
    targets = targets.withColumn("whole", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-12))
    targets = targets.withColumn("goal", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
    strata = stored(strata.drop("source").join(targets, "key"), "mix-strata")

    # Rows meet their source's figures by (source, stratum), so that a source with most of the rows is spread out.
    placed = facts.drop("source").join(strata, ["key", "stratum"])
    is_large = F.col("size") * LARGE_PART > F.col("source_size")
    large = placed.where(is_large).groupBy("key").agg(
        _choose_large(F.first("goal"), F.first("source_size"), F.collect_list(F.struct("draw", "size"))).alias("large")
    )
    small = F.when(is_large, F.lit(0)).otherwise(F.col("size"))
    small_words = placed.groupBy("key", "stratum").agg(F.sum(small).alias("small_words"))
    before = F.sum("small_words").over(Window.partitionBy("key").orderBy("stratum")) - F.col("small_words")
    plan = strata.join(small_words, ["key", "stratum"]).join(large, "key", "left").select(
        "key",
        "stratum",
        "source_size",
        "target",
        "whole",
        (F.col("goal") - F.coalesce("large.taken", F.lit(0)) - before).alias("rest"),
        F.filter("large.draws", lambda draw: _stratum(draw) == F.col("stratum")).alias("draws"),
    )

    within = Window.partitionBy("key", "stratum").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, 0)
    judged = keyed.drop("source").join(plan, ["key", "stratum"]).withColumn("running", F.sum(small).over(within))
    once_more = F.when(is_large, F.array_contains("draws", F.col("draw"))).otherwise(F.col("running") - F.col("size") / 2 < F.col("rest"))
    copies = F.col("whole") + F.when(F.col("size") > 0, once_more.cast("int")).otherwise(0)
    return judged.select("document", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, with all its columns."""
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mix_sources(docs, **options).select("document", repeats.alias("repeat")).select("document.*")

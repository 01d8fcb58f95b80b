"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed size. Equal blocks get the same integer
name, and different blocks get different ones, because names are handed out over
the sorted distinct contents, never over hashes alone. Adjacent names are then
paired and the pairs named in the same way, until one name is left per text. Two
texts are equal exactly when they took the same number of levels to the same name.

Block contents cross the network once. A 64-bit tag leads each block to its name
afterwards; tags that two different contents share are looked up by content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.tables import stored

BLOCK_BYTES = 16384


def _content_names(blocks: DataFrame) -> DataFrame:
    """(tag, block, name): one integer for each distinct block, in sorted order within each partition."""
    distinct = blocks.groupBy("tag", "block").agg(F.count(F.lit(1)).alias("uses"))
    return distinct.sortWithinPartitions("tag", "block").select("tag", "block", F.monotonically_increasing_id().alias("name"))


def _name_blocks(blocks: DataFrame) -> DataFrame:
    """(row, id, sha256, pos, name) for every block of every text."""
    cells = blocks.select("row", "id", "sha256", "pos", "tag")
    names = stored(_content_names(blocks).select("tag", "name"), "block-names")
    shared = names.groupBy("tag").count().where("count > 1").select("tag")
    if shared.isEmpty():
        return cells.join(names, "tag").drop("tag")
    by_tag = cells.join(names.join(shared, "tag", "left_anti"), "tag").drop("tag")
    unclear = blocks.join(shared, "tag", "left_semi")
    contents = stored(_content_names(unclear), "block-contents")
    # Below zero, these names cannot meet those of the other blocks.
    by_content = unclear.join(contents, ["tag", "block"]).withColumn("name", -1 - F.col("name"))
    return by_tag.unionByName(by_content.select(by_tag.columns))


def _name_pairs(cells: DataFrame) -> DataFrame:
    """The next level: adjacent names become one; a last name without a neighbour is paired with null."""
    odd = F.col("pos") % 2 == 1
    pairs = cells.groupBy("row", "id", "sha256", F.floor(F.col("pos") / 2).alias("pos")).agg(
        F.max(F.when(~odd, F.col("name"))).alias("left"), F.max(F.when(odd, F.col("name"))).alias("right")
    )
    pairs = stored(pairs, "name-pairs")
    distinct = pairs.groupBy("left", "right").agg(F.count(F.lit(1)).alias("uses")).sortWithinPartitions("left", "right")
    names = stored(distinct.select("left", "right", F.monotonically_increasing_id().alias("name")), "pair-names")
    same = (pairs["left"] == names["left"]) & pairs["right"].eqNullSafe(names["right"])
    return pairs.join(names, same).select("row", "id", "sha256", "pos", "name")


def name_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    tag: Callable[[str], Column] = F.xxhash64,
) -> DataFrame:
    """One row per document: row, id, sha256 and its text's identity (level, name).

    A null text counts as an empty one. ``row`` tells repeated rows apart.
    ``tag`` maps a column of blocks to integers; any function of the contents
    gives the same groups.
    """
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), body.alias("body"))
    cuts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.octet_length("body") - 1) / block_bytes)).cast("int"))
    blocks = rows.select(
        "row",
        "id",
        F.sha2("body", 256).alias("sha256"),
        F.posexplode(F.transform(cuts, lambda i: F.substring(F.col("body"), i * block_bytes + 1, F.lit(block_bytes)))).alias("pos", "block"),
    ).withColumn("tag", tag("block").cast("long"))
    cells = stored(_name_blocks(blocks), "named-blocks")
    width = (cells.agg(F.max("pos")).first()[0] or 0) + 1
    done, level = [], 0
    while True:
        longer = cells.where("pos = 1").select("row")
        whole = cells if width == 1 else cells.join(longer, "row", "left_anti")
        done.append(whole.select("row", "id", "sha256", F.lit(level).alias("level"), "name"))
        if width == 1:
            break
        cells = stored(_name_pairs(cells.join(longer, "row", "left_semi")), "named-pairs")
        width, level = (width + 1) // 2, level + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Which document stays of each group of equal texts.

    Returns one row per input row: the id, ``keep_id`` (the largest id of the
    group; null ids rank lowest), ``group_size``, ``kept`` and ``text_sha256``.
    Texts are compared byte for byte. Of repeated rows with the same id and
    text, one is kept. An empty table gives an empty result.
    """
    named = name_texts(docs, id_col, text_col, **options)
    groups = named.groupBy("level", "name").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct("id", "row")).alias("keep")
    )
    return named.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_col),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, one of each group of equal texts, with all their columns."""
    kept = copy_groups(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_sha256"))
    body = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)
    rows = docs.select(F.col(id_col).alias("_id"), body.alias("_sha256"), F.struct("*").alias("_document"))
    same = rows["_id"].eqNullSafe(kept["_id"]) & (rows["_sha256"] == kept["_sha256"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["_id", "_sha256"]).select("_document.*")

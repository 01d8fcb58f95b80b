"""Near duplicates by MinHash with tensored banding.

Each document gets two small collections of ``WIDTH`` hashes, each made of
``DEPTH`` minima. Every pair of one hash from either collection is the key of one
of WIDTH * WIDTH tables, so 100 tables need 60 minima instead of 600. Two
documents that share a key are candidates, confirmed on their full shingle sets.

Documents with equal shingle sets form one class first. Within a bucket, each
class is compared with the most central ones, those that share the most keys with
others: versions of one text resemble the version with the fewest changes most.
So a bucket gives a few pairs per member, however large it is.

Where that leaves a bucket in several components, every member outside the largest
one is compared with all others, block by block inside tasks that return links
only. So no link between members of a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.components import components
from footfall.llm.shingles import mix, shingle_sets
from footfall.llm.tables import stored

WIDTH, DEPTH = 10, 3
PIVOTS = 8
SMALL_BUCKET = 64
#: Shingles on either side of a block of comparisons, about.
BLOCK_SHINGLES = 1 << 21
#: Parts that the classes of one home are dealt into before they find their blocks.
SALTS = 32
_SEEDS = mix(np.arange(1, 2 * WIDTH * DEPTH + 1, dtype=np.uint64))
_CHUNK = 1 << 16
#: Bits of the filter that finds the texts to compare; beyond some 50 million such texts it lets others through as well.
FILTER_BITS = 1 << 27
_PART_BITS = 1 << 15


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of every hash function over one or more shingles."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), _CHUNK // 16):
        part = shingles[i : i + _CHUNK // 16]
        least = np.minimum(least, ((part ^ _SEEDS[:, None]) * (_SEEDS[:, None] | np.uint64(1))).min(axis=1))
    return least


def _halves(shingles: np.ndarray) -> np.ndarray:
    grouped = mix(_minima(shingles)).reshape(2 * WIDTH, DEPTH)
    return mix(grouped[:, 0] + mix(grouped[:, 1] + mix(grouped[:, 2]))).view(np.int64)


def _set_id(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that identify a set of shingles."""
    return int(mix(shingles).sum().view(np.int64)), int(mix(shingles ^ _SEEDS[0]).sum().view(np.int64))


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, high, low, halves = [], [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                n.append(len(shingles))
                a, b = _set_id(shingles)
                high.append(a)
                low.append(b)
                halves.append(_halves(shingles) if len(shingles) else [])
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(halves, pa.list_(pa.int64()))], ["id", "n", "high", "low", "halves"])

    return run


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for each id's hash."""
    spot = ids.select(_spot("id").alias("spot"))
    parts = spot.groupBy(F.floor(F.col("spot") / _PART_BITS).alias("part")).agg(F.bitmap_construct_agg(F.col("spot") % _PART_BITS).alias("bits"))
    bitmap = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for part, bits in parts.toLocalIterator():
        bitmap[part * _PART_BITS // 8 : (part + 1) * _PART_BITS // 8] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap


def _spot(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(FILTER_BITS))


def _full_sets(width: int, bitmap: Broadcast):
    """(high, low, shingles) of all texts whose ids pass the bitmap, and of a few others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spot = batch.column(0).to_numpy()
            wanted = (bitmap.value[spot >> 3] >> (spot & 7).astype(np.uint8)) & 1
            sets = list(shingle_sets(batch.column(1).filter(pa.array(wanted.astype(bool))), width))
            ids = [_set_id(s) for s in sets]
            high, low = pa.array([i[0] for i in ids], pa.int64()), pa.array([i[1] for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([high, low, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["high", "low", "shingles"])

    return run


def _buckets(classes: DataFrame) -> DataFrame:
    """(key, class, n, members) for all table keys that at least two classes share."""
    halves = classes.select("class", "n", F.posexplode("halves").alias("i", "half"))
    shared = halves.groupBy("i", "half").count().where("count > 1").drop("count")
    # A key can only be shared if both of its hashes are.
    own = halves.join(shared, ["i", "half"]).groupBy("class", "n").agg(F.collect_list(F.struct("i", "half")).alias("halves"))
    left = F.filter("halves", lambda h: h["i"] < WIDTH)
    right = F.filter("halves", lambda h: h["i"] >= WIDTH)
    keys = own.select("class", "n", F.explode(left).alias("l"), right.alias("right")).select("class", "n", "l", F.explode("right").alias("r"))
    keys = keys.select(F.xxhash64("l.i", "l.half", "r.i", "r.half").alias("key"), "class", "n")
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return stored(keys.join(counts, "key"), "buckets")


def _candidates(buckets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of classes whose sizes allow the similarity."""
    central = buckets.groupBy("class").agg(F.sum("members").alias("central"))
    ranked = stored(buckets.join(central, "class"), "ranked-buckets")
    small = ranked.where(F.col("members") <= SMALL_BUCKET)
    order = Window.partitionBy("key").orderBy(F.desc("central"), "class")
    first = small.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PIVOTS).select("key", "class", "n")
    part = F.pmod(F.xxhash64("class"), F.lit(PIVOTS))
    best = ranked.where(F.col("members") > SMALL_BUCKET).groupBy("key", part.alias("part")).agg(F.max(F.struct("central", "class", "n")).alias("best"))
    pivots = first.unionByName(best.select("key", "best.class", "best.n")).toDF("key", "pivot", "pivot_n")
    near = 100 * F.least("n", "pivot_n") >= percent * F.greatest("n", "pivot_n")
    pairs = ranked.select("key", "class", "n").join(pivots, "key").where((F.col("class") != F.col("pivot")) & near)
    return pairs.select(F.least("class", "pivot").alias("a"), F.greatest("class", "pivot").alias("b")).distinct()


def _sets_of(wanted: DataFrame, classes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """(class, shingles): the full shingle sets of the classes in ``wanted``."""
    wanted = stored(wanted.join(classes.select("class", "id", "high", "low"), "class"), "compared-classes")
    # Each task picks out the texts it needs by a small bitmap, so that no text crosses the network.
    bitmap = texts.sparkSession.sparkContext.broadcast(_id_filter(wanted))
    sets = texts.select(_spot("id"), "text").mapInArrow(_full_sets(width, bitmap), "high long, low long, shingles array<long>")
    return stored(sets.join(wanted, ["high", "low"]).dropDuplicates(["class"]).select("class", "shingles"), "shingle-sets")


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), classes, texts, width)
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    common = F.size(F.array_intersect("left", "right"))
    return both.where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b")


def _divided(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """(key, class, n, root, top) of the buckets that hold several components; ``top`` is the one with most members there."""
    rooted = buckets.join(roots, F.col("class") == F.col("node"), "left")
    rooted = stored(rooted.select("key", "class", "n", F.coalesce("root", "class").alias("root")), "rooted-buckets")
    shares = rooted.groupBy("key", "root").agg(F.count(F.lit(1)).alias("own"))
    tops = shares.groupBy("key").agg(F.max(F.struct("own", "root")).alias("top"), F.count(F.lit(1)).alias("roots"))
    return stored(rooted.join(tops.where("roots > 1").select("key", "top"), "key"), "divided-buckets")


def _blocks(divided: DataFrame, percent: int) -> DataFrame:
    """Which classes meet in which block (home, band, i, j), as members or as queries.

    A class is a member at its ``home``, the largest component it shares a bucket
    with. Outside its bucket's largest component, it is also a query at the homes
    of all that it shares a bucket with. Bands of sizes keep apart what differs too much.
    """
    band = F.floor(F.log("n") / float(-np.log(0.0099 * percent))).cast("int")
    members = divided.groupBy("class", "n", "root").agg(F.max("top")["root"].alias("home"))
    members = stored(members.withColumn("band", band), "block-members")
    homes = divided.select("key", "class").join(members.select("class", "home"), "class").select("key", "home").distinct()
    queries = divided.where(F.col("root") != F.col("top.root")).select("key", "class", "n", "root").join(homes, "key").drop("key").distinct()
    queries = stored(queries.withColumn("band", F.explode(F.array(band - 1, band, band + 1))), "block-queries")

    def cut(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("home", "band").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias(name))

    cuts = cut(members, "rows").join(cut(queries, "columns"), ["home", "band"])
    cuts = cuts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.hash("class"), F.lit(SALTS))

    def placed(rows: DataFrame, own: str, other: str, at: str, along: str, query: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("class"), F.col(own)).cast("int").alias(at)
        spread = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(along)
        return rows.withColumn("salt", salt).join(cuts, ["home", "band", "salt"]).select("home", "band", "class", "root", F.lit(query).alias("query"), block, spread)

    return placed(members, "rows", "columns", "i", "j", False).unionByName(placed(queries, "columns", "rows", "j", "i", True))


def _links_in_block(percent: int):
    """One link (a, b) for each query and each other component with a member that is similar enough."""

    def run(block: pa.Table) -> pa.Table:
        query = block["query"].to_numpy()
        roots = block["root"].to_numpy()
        sets = block["shingles"].combine_chunks()
        sizes = sets.value_lengths().to_numpy()
        begins = np.cumsum(sizes) - sizes
        shingles = sets.flatten().to_numpy()
        owner = np.repeat(np.arange(len(sizes)), sizes)
        at_member = ~query[owner]
        held, owner = shingles[at_member], owner[at_member]
        order = np.argsort(held)
        held, owner = held[order], owner[order]
        a, b = [], []
        for i in np.flatnonzero(query):
            own = shingles[begins[i] : begins[i] + sizes[i]]
            low = np.searchsorted(held, own)
            found = np.searchsorted(held, own, side="right") - low
            places = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
            common = np.bincount(owner[places], minlength=len(sizes))
            near = (common > 0) & (100 * common >= percent * (sizes[i] + sizes - common)) & (roots != roots[i])
            others = np.unique(roots[near])
            a.append(np.full(len(others), roots[i]))
            b.append(others)
        columns = [np.concatenate([np.zeros(0, dtype=np.int64), *side]) for side in (a, b)]
        return pa.table(columns, ["a", "b"])

    return run


def _all_roots(buckets: DataFrame, roots: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(class, root) for every class, after the comparisons that the buckets' central members leave open."""
    rooted = classes.select("class").join(roots, F.col("class") == F.col("node"), "left").select("class", F.coalesce("root", "class").alias("root"))
    divided = _divided(buckets, roots)
    if divided.isEmpty():
        return rooted
    blocks = stored(_blocks(divided, percent), "blocks")
    sets = _sets_of(blocks.select("class").distinct(), classes, texts, width)
    links = blocks.join(sets, "class").groupBy("home", "band", "i", "j").applyInArrow(_links_in_block(percent), "a long, b long")
    merged = components(links).toDF("root", "final")
    return rooted.join(merged, "root", "left").select("class", F.coalesce("final", "root").alias("root"))


def near_copies(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id that links reach, its own included) and ``kept`` (whether that is
    its own). A text with fewer words than a shingle counts as one shingle; texts
    that are null or without words are linked with nothing. Repeated rows share
    their result. Null ids count as larger than all others.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = texts.mapInArrow(_sketch(shingle_words), f"id {id_type}, n long, high long, low long, halves array<long>")
    sketches = stored(sketches, "sketches")
    classes = sketches.where("n > 0").groupBy("high", "low", "n").agg(F.min("id").alias("id"), F.any_value("halves").alias("halves"))
    classes = stored(classes.withColumn("class", F.monotonically_increasing_id()), "shingle-classes")
    buckets = _buckets(classes)
    pairs = stored(_candidates(buckets, percent), "candidates")
    roots = components(_confirmed(pairs, classes, texts, shingle_words, percent))
    roots = _all_roots(buckets, roots, classes, texts, shingle_words, percent)

    labelled = classes.select("class", "high", "low", "id").join(roots, "class").select("high", "low", "id", "root")
    least = labelled.groupBy("root").agg(F.min("id").alias("component"))
    result = sketches.join(labelled.join(least, "root").select("high", "low", "component"), ["high", "low"], "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return result.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents left when one of each group of near duplicates stays, with all their columns.

    The one with the smallest id stays. Ids may be null or repeated: id and text
    together tell documents apart. Of repeated rows with the same id and text, one stays.
    """
    # The smallest of these is the smallest id; null ids come last.
    identity = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    named = docs.select(identity.alias("_row"), F.col(text_col).alias("_text"))
    dropped = near_copies(named, id_col="_row", text_col="_text", **options).where("NOT kept").select("_row")
    rows = docs.select(identity.alias("_row"), F.struct("*").alias("_document"))
    return rows.join(dropped, "_row", "left_anti").dropDuplicates(["_row"]).select("_document.*")

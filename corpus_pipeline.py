"""The corpus pipeline: from raw documents to the tokens of a training mix.

Each stage takes (spark, docs, folder), works on everything its predecessor kept
and returns documents; the last one returns their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import block_naming, byte_bpe, source_mixing, tensored_minhash, toxicity_grammar
from footfall.llm.queries import RANKS, documents, labels
from footfall.llm.tables import stored


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity grammar rejects."""
    return toxicity_grammar.drop_toxic(docs, toxicity_grammar.learn_stems(docs, labels(spark, folder)))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return block_naming.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return tensored_minhash.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share of the mix."""
    return source_mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of every document of the mix."""
    return byte_bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("byte bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the ``documents`` of a folder; each result is written before the next stage."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

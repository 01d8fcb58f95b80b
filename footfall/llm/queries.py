"""The corpus operators applied to the ``documents`` and ``conversations`` tables of a folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    block_naming,
    byte_bpe,
    pivot_search,
    quality_pu,
    slot_sharding,
    source_mixing,
    surrogates,
    tensored_minhash,
    toxicity_grammar,
    vector_codes,
    weighted_fingerprints,
    whitening,
)
from footfall.llm.labelled import fold
from footfall.session import scratch_path


#: The vocabulary file that documents are encoded with.
RANKS = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of the copy that stays."""
    return block_naming.copy_groups(documents(spark, folder))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shard out of 40 of near equal bytes."""
    return slot_sharding.shard_by_bytes(documents(spark, folder), scratch_path(spark, "slot-map"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that a mix of one and a half times the corpus takes from it."""
    mix = source_mixing.mix_sources(documents(spark, folder), carry=["doc_id"])
    return mix.select("document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return tensored_minhash.near_copies(documents(spark, folder), shingle_words=3, percent=85)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's tokens and of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return byte_bpe.token_digests(byte_bpe.encode_texts(documents(spark, folder), ranks), ranks)


def edit_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and how alike it is to an edited version and to the next one."""
    return weighted_fingerprints.edit_likeness(documents(spark, folder))


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that saw no label of the held-out fifth."""
    docs, held_out = documents(spark, folder), fold("doc_id", 5) == 0
    model = quality_pu.train(docs.where(~held_out), labels(spark, folder).where(~held_out))
    return _judged(quality_pu.score_documents(docs, model), held_out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a grammar that saw no label of the held-out quarter."""
    docs, held_out = documents(spark, folder), fold("doc_id", 4) == 2
    stems = toxicity_grammar.learn_stems(docs, labels(spark, folder).where(~held_out))
    return _judged(toxicity_grammar.score_documents(docs, stems), held_out)


def without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates in place of personal data and secrets.

    SURROGATE_KEY keeps surrogates the same from run to run; unset, each run draws its own key.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return surrogates.replace_personal_data(documents(spark, folder).select("doc_id", "text"), key).select("doc_id", "n_replaced", "text")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of four bytes, with what the code loses."""
    return vector_codes.compress(embeddings(spark, folder))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    return pivot_search.top_matches(embeddings(spark, folder), F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the sixteen leading components, uncorrelated and of unit variance."""
    return whitening.whiten(embeddings(spark, folder))

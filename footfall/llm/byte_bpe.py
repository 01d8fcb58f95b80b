"""Byte-level BPE encoding and decoding as a tree reduction.

A text is encoded by halves. Where two halves meet, a window around the seam is
encoded again and grows until the tokens outside it cannot depend on what lies
inside. Two facts decide that:

* no match of the split pattern runs from a visible character into a space, so
  such a place always parts two matches, whatever surrounds it;
* within one very long match, a token sequence is the BPE encoding if each pair
  of neighbours, encoded on its own, stays the same two tokens.

So the cost grows with the length of a text even if it holds one endless word.
Decoding joins the bytes of both halves of the tokens, up the same kind of tree.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest part of a text, and of one match of the split pattern, that is encoded in one go.
LEAF_CHARS = 512
LEAF_BYTES = 64
_SEAM = regex.compile(r"(?<=\S)(?=[ \n])")


class TreeCodec:
    """Encodes and decodes with the ranks of one vocabulary (lines of base64 token and rank)."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS, leaf_bytes: int = LEAF_BYTES):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.leaf = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.matches = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.leaf_chars, self.leaf_bytes = leaf_chars, leaf_bytes

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.leaf.encode_ordinary(text)
        middle = len(text) // 2
        return self._join(text[:middle], text[middle:])

    def _join(self, left: str, right: str) -> list[int]:
        before, after, reach = self.encode(left), self.encode(right), 32
        while True:
            start = [m.start() for m in _SEAM.finditer(left, max(0, len(left) - reach))]
            end = _SEAM.search(right, 0, reach + 1)
            from_start, to_end = not start and reach >= len(left), not end and reach >= len(right)
            if (start or from_start) and (end or to_end):
                break
            reach *= 2
        first = start[-1] if start else 0
        last = end.start() if end else len(right)
        kept = self._cut(before[::-1], len(left[first:].encode()))
        rest = self._cut(after, len(right[:last].encode()))
        return before[: len(before) - kept] + self._window(left[first:] + right[:last]) + after[rest:]

    def _cut(self, tokens: list[int], size: int) -> int:
        """How many of the first tokens hold ``size`` bytes."""
        n = 0
        while size > 0:
            size -= len(self.tokens[tokens[n]])
            n += 1
        return n

    def _window(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.leaf.encode_ordinary(text)
        out: list[int] = []
        for match in self.matches.findall(text):
            out += self.leaf.encode_ordinary(match) if len(match) <= self.leaf_bytes else self.encode_match(match.encode())
        return out

    def encode_match(self, data: bytes) -> list[int]:
        """The tokens of one match of the split pattern, by halves."""
        if len(data) <= self.leaf_bytes:
            return self._merge(data)
        left, right = self.encode_match(data[: len(data) // 2]), self.encode_match(data[len(data) // 2 :])
        reach = 1
        while True:
            outer, inner = left[:-reach], left[-reach:] + right[:reach]
            rest = right[reach:]
            middle = self._merge(b"".join(self.tokens[t] for t in inner))
            if (not outer or self._apart(outer[-1], middle[0])) and (not rest or self._apart(middle[-1], rest[0])):
                return outer + middle + rest
            reach *= 2

    def _apart(self, a: int, b: int) -> bool:
        return self._merge(self.tokens[a] + self.tokens[b]) == [a, b]

    def _merge(self, data: bytes) -> list[int]:
        """Plain BPE: join the leftmost pair of the lowest rank until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, len(self.ranks) + 1) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest > len(self.ranks):
                break
            i = ranks.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def decode(self, tokens: list[int]) -> bytes:
        if len(tokens) <= self.leaf_chars:
            return b"".join(map(self.tokens.__getitem__, tokens))
        middle = len(tokens) // 2
        return self.decode(tokens[:middle]) + self.decode(tokens[middle:])


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> TreeCodec:
    return TreeCodec(ranks)


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, tokens) for every row. A null text counts as empty and has no tokens; repeated rows stay.

    ``ranks_path`` is read on the driver; its content travels with the tasks.
    """
    ranks = Path(ranks_path).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                tokens = [np.array(codec.encode(t.as_py() or ""), dtype=np.int32) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(tokens, pa.list_(pa.int32()))], [id_col, "tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, tokens array<int>")


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of ``encoded`` with the bytes of their tokens in a new column ``decoded``."""
    ranks = Path(ranks_path).read_bytes()

    @F.arrow_udf("binary")
    def decode(tokens: pa.Array) -> pa.Array:
        codec = _codec(ranks)
        return pa.array([codec.decode(t.as_py() or []) for t in tokens], pa.binary())

    return encoded.withColumn("decoded", decode("tokens"))


def token_digests(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256): fingerprints of the ids and of the text they decode to."""
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return decode_tokens(encoded, ranks_path).select(
        id_col,
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""A quality classifier learned from trusted positives and unlabelled text.

Nothing is known to be bad: the model sees texts marked as good, a sample of
unlabelled web text, and the share of good texts among all (the class prior),
estimated from the same two samples. It minimises the non-negative unbiased risk:
the loss of calling unlabelled text bad, less the part that good texts cause
there, which may not fall below zero. The trusted texts should be a fair sample of
all good ones; kinds of good text that are missing among them count as poor.

The logistic loss leaves many poor texts with middling scores. So the scores are
then shifted to put the cut with the least estimated error at ``CUT``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.labelled import sampled_texts
from footfall.llm.shingles import text_bytes, word_hashes

MAX_POSITIVES = 10_000
MAX_UNLABELLED = 20_000
BINS = 12
#: Texts that score at least this much count as good.
CUT = 0.3
#: Error that a lower cut may add: it spares good texts unlike those seen in training.
SLACK = 0.002


def _in(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for a, b in ranges:
        table[a : b + 1] = True
    return table


#: Bytes of upper-case letters, digits, sentence marks, other symbols, line ends, and parts of letters beyond ASCII.
_KINDS = (_in((65, 90)), _in((48, 57)), _in((44, 44), (46, 46)), _in((33, 43), (58, 64), (91, 96), (123, 126)), _in((10, 10)), _in((128, 255)))


def features(texts: pa.Array) -> np.ndarray:
    """Length, kinds of characters and repetition of each text, as one row of numbers."""
    data, offsets = text_bytes(texts)
    words, starts = word_hashes(texts)
    out = np.zeros((len(texts), len(_KINDS) + 6))
    for i, (a, b, c, d) in enumerate(zip(offsets[:-1], offsets[1:], starts[:-1], starts[1:])):
        own, n = words[c:d], d - c
        counts = np.bincount(data[a:b], minlength=256)
        size = max(1, b - a)
        repeats = np.unique(own, return_counts=True)[1] if n else np.ones(1)
        pairs = len(np.unique(own[:-1] * np.uint64(3) + own[1:])) / (n - 1) if n > 1 else 1.0
        same_next = (own[:-1] == own[1:]).mean() if n > 1 else 0.0
        out[i, : len(_KINDS)] = [counts[kind].sum() / size for kind in _KINDS]
        out[i, len(_KINDS) :] = [np.log1p(n), size / max(1, n), len(repeats) / max(1, n), repeats.max() / max(1, n), pairs, same_next]
    return out


@dataclass(frozen=True)
class QualityModel:
    """An additive model: each feature's bin has a weight of its own."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def design(self, x: np.ndarray) -> np.ndarray:
        bins = np.stack([np.searchsorted(edge, column, side="right") for edge, column in zip(self.edges, x.T)], axis=1)
        return bins + np.arange(x.shape[1]) * BINS

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[self.design(x)].sum(axis=1) + self.bias)))


def best_cut(good: np.ndarray, web: np.ndarray, prior: float) -> float:
    """The value that separates good texts from the rest of the web with nearly the least error, from the values of both samples."""
    cuts = np.unique(good)
    missed = np.searchsorted(np.sort(good), cuts) / len(good)
    called = 1 - np.searchsorted(np.sort(web), cuts) / len(web)
    error = prior * missed + np.maximum(0, called - prior * (1 - missed))
    least = cuts[np.argmax(error <= error.min() + SLACK)]
    # Halfway to what lies below, so that clearly separate groups both keep clear of the cut.
    return float((least + web[web < least].max(initial=least - 20)) / 2)


def _descend(
    positive: np.ndarray, unlabelled: np.ndarray, bias: float, slope: Callable[..., np.ndarray], steps: int, rate: float
) -> QualityModel:
    """Adam steps over both whole samples along ``slope(gradient, p_good, p_web)``.

    ``gradient("good" or "web", per_row)`` sums a value per row over the weights that the row uses.
    """
    edges = np.quantile(unlabelled, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    model = QualityModel(edges, np.zeros(BINS * unlabelled.shape[1]), bias)
    designs = {"good": model.design(positive), "web": model.design(unlabelled)}
    theta = np.append(model.weights, model.bias)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)

    def gradient(sample: str, per_row: np.ndarray) -> np.ndarray:
        design = designs[sample]
        by_bin = np.bincount(design.ravel(), np.repeat(per_row, design.shape[1]), len(theta) - 1)
        return np.append(by_bin, per_row.sum()) / len(design)

    for step in range(1, steps + 1):
        p_good, p_web = (1 / (1 + np.exp(-(theta[design].sum(axis=1) + theta[-1]))) for design in designs.values())
        down = slope(gradient, p_good, p_web)
        down[:-1] += 1e-4 * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * down, 0.999 * square + 0.001 * down**2
        theta = theta - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(edges, theta[:-1], float(theta[-1]))


def good_share(good: np.ndarray, web: np.ndarray, doubt: float = 0.1) -> float:
    """The share of good texts in the web sample, from the scores of both samples by a model that saw neither.

    Above any cut, the web holds at least its share of the good texts found there. The cut taken is the one at
    which the quotient of both rates, with its sampling error at confidence 1 - ``doubt``, is least.
    """
    cuts = np.unique(good)
    found = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    called = 1 - np.searchsorted(np.sort(web), cuts) / len(web)
    error = sum(np.sqrt(np.log(4 / doubt) / (2 * len(sample))) for sample in (good, web))
    best = np.argmin((called + error) / found)
    return float(called[best] / found[best])


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 300, rate: float = 0.05) -> float:
    """The class prior: a model that tells both samples apart learns from one half of each and is read on the other."""

    def apart(gradient, p_good, p_web):
        return gradient("good", p_good - 1) + gradient("web", p_web)

    shares = []
    for seen in (0, 1):
        model = _descend(positive[seen::2], unlabelled[seen::2], 0.0, apart, steps, rate)
        shares.append(good_share(model.scores(positive[1 - seen :: 2]), model.scores(unlabelled[1 - seen :: 2])))
    return float(np.clip(np.mean(shares), 0.01, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05) -> QualityModel:
    """Minimise the non-negative risk with the logistic loss."""

    def risk(gradient, p_good, p_web):
        bad_risk = -np.log1p(-p_web.clip(0, 1 - 1e-9)).mean() + prior * np.log1p(-p_good.clip(0, 1 - 1e-9)).mean()
        bad = gradient("web", p_web) - prior * gradient("good", p_good)
        # Below zero, the estimate has overfitted: step back along that part alone.
        return prior * gradient("good", p_good - 1) + bad if bad_risk >= 0 else -bad

    model = _descend(positive, unlabelled, float(np.log(prior / (1 - prior))), risk, steps, rate)

    def values(x: np.ndarray) -> np.ndarray:
        return model.weights[model.design(x)].sum(axis=1)

    return replace(model, bias=float(np.log(CUT / (1 - CUT))) - best_cut(values(positive), values(unlabelled), prior))


def _featured(rows: DataFrame) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(features(batch.column(0))), pa.list_(pa.float64()))], ["x"])

    found = rows.select("text").mapInArrow(run, "x array<double>").toArrow().column("x").to_pylist()
    # In an order of their own, so that reruns agree and both halves of a sample are alike.
    return np.array(sorted(found)) if found else np.zeros((0, len(_KINDS) + 6))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel | None:
    """Fit on at most ``max_positives`` good and ``max_unlabelled`` unlabelled documents.

    ``labels`` holds (id, quality). Rows with quality 1 are the trusted positives;
    other labels are not used. With fewer than two positives there is no model.
    """
    texts = docs.select(id_col, F.col(text_col).alias("text"))
    marked = labels.where("quality = 1").select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(max_positives)
    # The limit bounds the broadcast; an id may still stand for many documents.
    trusted = texts.join(F.broadcast(marked), id_col, "left_semi")
    positive = _featured(sampled_texts(trusted, max_positives, id_col))
    unlabelled = _featured(sampled_texts(texts, max_unlabelled, id_col))
    if len(positive) < 2:
        return None
    return fit(positive, unlabelled, estimate_prior(positive, unlabelled))


def score_documents(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row: from 0 (poor) to 1, good from ``CUT`` on (0.5 without a model).

    Null and empty texts are scored like any other text of length zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(features(batch.column(1))) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, score double")

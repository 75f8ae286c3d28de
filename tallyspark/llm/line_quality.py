"""Document quality from a conditional random field over lines.

Every line is good or bad; the chances depend on the line's own shape, on that
of its neighbours and on their labels. A document's score is the share of its
text that stands in good lines, by the forward-backward marginals.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents (by hash order of their ids) that the field is fitted to.
FIT_DOCUMENTS = 4000
#: One document in so many is held out of the fit, by the checksum of its id.
HELD_OUT_OF = 5
#: Least score of a document that is predicted to be good.
GOOD_FROM = 0.3
#: Line cells (documents x longest document) that are worked on at once.
CELLS = 200_000

SYMBOLS = re.compile(r"[^\w\s.,;:'’()-]")
UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
DIGITS = re.compile(r"[0-9]")


def line_features(text: str) -> np.ndarray:
    """One row per line with a word (at least one row): its own shape, then the mean of its neighbours'."""
    rows, seen = [], set()
    for line in [line for line in text.split("\n") if line.strip()] or [""]:
        words = line.split()
        size, count = max(1, len(line)), max(1, len(words))
        rows.append((
            1.0,
            len(SYMBOLS.findall(line)) / count,
            len(UPPER.findall(line)) / size * 4,
            len(DIGITS.findall(line)) / size * 4,
            sum(len(word) <= 3 for word in words) / count,
            size / count / 10,
            np.log(size) / 10,
            line in seen,
            len(set(words)) / count,
        ))
        seen.add(line)
    own = np.array(rows, float)
    around = np.zeros_like(own)
    around[1:] += own[:-1] / 2
    around[:-1] += own[1:] / 2
    return np.hstack([own, around])


@dataclass(frozen=True)
class LineField:
    unary: np.ndarray  # weight of each feature for "good"
    pair: np.ndarray  # 2 x 2, between neighbouring lines
    slope: float = 1.0  # from the share of good lines to the chance of a good document
    offset: float = 0.0


def _padded(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, documents))
    inputs = np.zeros((len(documents), longest, documents[0].shape[1]))
    real = np.zeros((len(documents), longest), bool)
    for number, rows in enumerate(documents):
        inputs[number, : len(rows)], real[number, : len(rows)] = rows, True
    return inputs, real


def forward_backward(inputs: np.ndarray, real: np.ndarray, field: LineField) -> tuple[np.ndarray, np.ndarray]:
    """Chance of "good" per line, and the expected label pairs of all neighbouring lines."""
    own = np.stack([np.zeros(real.shape), inputs @ field.unary], axis=2)
    step = np.exp(field.pair)

    def spread(start: np.ndarray, table: np.ndarray) -> np.ndarray:
        most = start.max(axis=1, keepdims=True)
        return np.log(np.exp(start - most) @ table) + most

    forward, backward = own.copy(), np.zeros_like(own)
    for at in range(1, real.shape[1]):
        forward[:, at] += spread(forward[:, at - 1], step)
    for at in range(real.shape[1] - 2, -1, -1):
        backward[:, at] = np.where(real[:, at + 1, None], spread(own[:, at + 1] + backward[:, at + 1], step.T), 0)
    both = forward + backward
    good = 1 / (1 + np.exp(np.clip(both[:, :, 0] - both[:, :, 1], -500, 500)))
    left, right = forward[:, :-1], (own + backward)[:, 1:]
    pairs = left[:, :, :, None] + right[:, :, None, :] + field.pair
    pairs = np.exp(pairs - pairs.max(axis=(2, 3), keepdims=True))
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return good, pairs[real[:, 1:]].sum(axis=0)


def fitted_field(texts: list[str], labels: list[int], steps: int = 250, rate: float = 0.3, decay: float = 2e-3) -> LineField:
    """Maximise the likelihood of each document's label on all of its lines."""
    documents = [line_features(text) for text in texts]
    order = np.argsort([len(rows) for rows in documents], kind="stable")
    groups = []
    for part in np.array_split(order, max(1, len(order) // 250)) if len(order) else []:
        inputs, real = _padded([documents[number] for number in part])
        groups.append((inputs, real, np.array([labels[number] for number in part])))
    total = max(1, sum(map(len, documents)))
    size = line_features("").shape[1]
    weights, speed = np.zeros(size + 4), np.full(size + 4, 1e-8)
    for _ in range(steps if groups else 0):
        gradient = -decay * weights
        for inputs, real, wanted in groups:
            good, pairs = forward_backward(inputs, real, LineField(weights[:size], weights[size:].reshape(2, 2)))
            gradient[:size] += np.einsum("dl,dlf->f", (wanted[:, None] - good) * real, inputs) / total
            seen = np.bincount(wanted * 3, weights=real[:, 1:].sum(axis=1), minlength=4)
            gradient[size:] += (seen - pairs.ravel()) / total
        speed += gradient**2
        weights = weights + rate * gradient / np.sqrt(speed)
    return LineField(weights[:size], weights[size:].reshape(2, 2))


def good_shares(texts: list[str], field: LineField) -> np.ndarray:
    """Share of each text, by length, that stands in good lines."""
    documents = [line_features(text) for text in texts]
    shares = np.zeros(len(texts))
    order = sorted(range(len(texts)), key=lambda number: len(documents[number]))
    while order:
        fit = max(1, CELLS // len(documents[order[-1]]))
        part, order = order[-fit:], order[:-fit]
        inputs, real = _padded([documents[number] for number in part])
        good, _ = forward_backward(inputs, real, field)
        sizes = np.exp(inputs[:, :, 6] * 10) * real
        shares[part] = (good * sizes).sum(axis=1) / sizes.sum(axis=1)
    return shares


def _log_odds(shares: np.ndarray) -> np.ndarray:
    shares = np.clip(shares, 1e-4, 1 - 1e-4)
    return np.log(shares / (1 - shares))


def quality_scores(texts: list[str], field: LineField) -> np.ndarray:
    """Chance of each text to be good."""
    return 1 / (1 + np.exp(-field.slope * _log_odds(good_shares(texts, field)) - field.offset))


def calibrated(field: LineField, texts: list[str], labels: list[int], steps: int = 3000) -> LineField:
    """Fit how the share of good lines tells the document's label."""
    if not texts:
        return field
    odds, wanted = _log_odds(good_shares(texts, field)), np.array(labels)
    slope, offset = 1.0, 0.0
    for _ in range(steps):
        error = wanted - 1 / (1 + np.exp(-slope * odds - offset))
        slope, offset = max(0.01, slope + 0.5 * (error * odds).mean()), offset + 0.5 * error.mean()
    return replace(field, slope=slope, offset=offset)


def line_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document (doc_id, text), learned from ``labels`` (doc_id, quality).

    The field is fitted to at most FIT_DOCUMENTS labelled documents outside the
    held-out fifth. Returns per row: doc_id, held_out, score (0 to 1) and
    predicted (1 from GOOD_FROM on). Null and empty texts are scored as one
    empty line. Without labels every score is one half.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_OF == 0, F.lit(False))
    chosen = labels.where(~held_out & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["text"] or ""))
    texts, marks = [row["text"] or "" for row in rows], [row["quality"] for row in rows]
    field = calibrated(fitted_field(texts, marks), texts, marks)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = quality_scores([text or "" for text in batch["text"]], field)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": scores, "predicted": (scores >= GOOD_FROM).astype(np.int32)})

    return docs.select("doc_id", held_out.alias("held_out"), "text").mapInPandas(score, "doc_id long, held_out boolean, score double, predicted int")

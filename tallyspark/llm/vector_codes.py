"""Short codes for embedding vectors: each part is replaced by the number of a codebook entry.

The nearest entry is found by equal-average search. The squared distance of two
parts is at least the squared gap of their component sums over their dimension.
So the entries are sorted by their sums, and the search starts at a part's own
sum and widens until that bound is over the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tables import written
from tallyspark.llm.vectors import matrix, whole_vectors


def nearest_entries(parts: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part in its own codebook, and the squared distance.

    ``parts`` is (rows, parts, width), ``codebooks`` (parts, entries, width).
    Of equally near entries the first counts.
    """
    rows, count, width = parts.shape
    entries = codebooks.shape[1]
    sums = codebooks.sum(axis=2)
    order = np.argsort(sums, axis=1, kind="stable")
    sums = np.take_along_axis(sums, order, axis=1)
    own = parts.sum(axis=2)
    above = np.stack([np.searchsorted(sums[n], own[:, n]) for n in range(count)], axis=1).ravel()
    below = above - 1
    # One search per part of every row. The last column is never reached: it stands for no entry.
    book = np.tile(np.arange(count), rows)
    flat, own = parts.reshape(-1, width), own.ravel()
    best = np.full(len(flat), np.iinfo(np.int64).max)
    found = np.full(len(flat), entries)
    open_ = np.arange(len(flat))
    while len(open_):
        up, down, of = above[open_], below[open_], book[open_]
        no_up, no_down = up >= entries, down < 0
        gap_up = np.where(no_up, np.inf, np.abs(sums[of, np.minimum(up, entries - 1)] - own[open_]))
        gap_down = np.where(no_down, np.inf, np.abs(own[open_] - sums[of, np.maximum(down, 0)]))
        gap = np.minimum(gap_up, gap_down)
        near = ~(gap * gap > width * best[open_].astype(float)) & (gap < np.inf)
        open_, of, upward = open_[near], of[near], (gap_up <= gap_down)[near]
        entry = order[of, np.where(upward, up[near], down[near])]
        away = flat[open_] - codebooks[of, entry]
        distance = np.einsum("ij,ij->i", away, away)
        better = (distance < best[open_]) | ((distance == best[open_]) & (entry < found[open_]))
        best[open_[better]], found[open_[better]] = distance[better], entry[better]
        above[open_[upward]] += 1
        below[open_[~upward]] -= 1
    return found.reshape(rows, count), best.reshape(rows, count)


def _cut(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors as (rows, parts, width)."""
    return matrix(vectors, parts * width).reshape(-1, parts, width)


def _improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts nearest to them; unused entries stay."""
    parts, entries, width = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            cut = _cut(batch.column("vector"), parts, width)
            found, _ = nearest_entries(cut, codebooks)
            np.add.at(counts, (np.arange(parts), found), 1)
            np.add.at(totals, (np.arange(parts), found), cut)
        part, entry = np.nonzero(counts)
        for place in range(width):
            yield pa.RecordBatch.from_pydict({
                "part": part, "entry": entry, "place": np.full(len(part), place), "total": totals[part, entry, place], "n": counts[part, entry],
            })

    sums = vectors.select("vector").mapInArrow(summed, "part long, entry long, place long, total long, n long")
    better = codebooks.copy()
    # At most one row per component of the codebooks.
    for part, entry, place, total, n in sums.groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("n")).collect():
        better[part, entry, place] = total // n
    return better


def vector_codes(embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Code every vector by the nearest codebook entry of each of its ``parts``.

    Components count as floor(256 * x). Codebooks start as the parts of the
    ``entries`` vectors of least vec_id and are improved ``rounds`` times.
    Vectors are cut into equal consecutive parts, shorter ones filled up with
    zeros first. Rows without a usable vector (see ``whole_vectors``) are left
    out; repeated rows each get their code; no rows give no rows.

    Returns vec_id, code (two hex digits per part), error (squared distance to
    the coded vector), label_error (the error of all vectors with the same
    label, null included) and codebooks_sha256 (all components of the final
    codebooks).
    """
    vectors = written(whole_vectors(embeddings.select("vec_id", "embedding", "label")).drop("embedding"))
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").toArrow().column("vector").combine_chunks()
    codebooks = _cut(first, parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if len(first) else 0):
        codebooks = _improved(vectors, codebooks)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distance = nearest_entries(_cut(batch.column("vector"), parts, width), codebooks)
            codes = [bytes(row).hex() for row in found.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(distance.sum(axis=1))], ["vec_id", "label", "code", "error"]
            )

    label = vectors.schema["label"].dataType.simpleString()
    codes = written(vectors.mapInArrow(coded, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, label {label}, code string, error long"))
    of_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )

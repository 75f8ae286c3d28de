"""Pack documents into training sequences of a fixed length.

Documents stay in order. Where to cut is chosen by dynamic programming: the
cost of a sequence is its padding, plus a penalty where a cut splits a
document, small at a sentence's end and larger elsewhere. The best start of a
sequence comes from a monotone queue, so the work per possible cut is constant.
Each task packs its own rows; nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.subwords import SubwordIds, vocabulary_path

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Cost of a cut inside a document, in tokens of padding.
SENTENCE_CUT = 4
WORD_CUT = 24
#: Tokens that are packed together; bounds the memory of a task beside its longest text.
BLOCK_TOKENS = 128 * SEQUENCE_TOKENS
TEXTS_AT_ONCE = 500

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def padding(tokens: int, size: int = SEQUENCE_TOKENS) -> int:
    """Tokens that fill up a sequence; one whose length is a power of two needs none."""
    return 0 if tokens & (tokens - 1) == 0 else size - tokens


def unpadded_sequences(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the places where a sequence that needs no padding ends, ascending, and of those where it starts."""
    number_at = np.full(places[-1] + 1, -1)
    number_at[places] = np.arange(len(places))
    begins = places[:, None] - (1 << np.arange(size.bit_length()))
    starts = np.where(begins >= 0, number_at[np.maximum(begins, 0)], -1)
    ends, powers = np.nonzero(starts >= 0)
    return ends, starts[ends, powers]


def best_cuts(places: list[int], costs: list[int], size: int = SEQUENCE_TOKENS) -> list[int]:
    """Cheapest sequence ends.

    ``places`` are the positions where a cut may stand, ascending from 0 to the
    end and at most ``size`` apart; ``costs`` what a cut costs there.
    """
    total, came_from = [0] * len(places), [0] * len(places)
    ends, starts = unpadded_sequences(np.array(places), size)
    starts, upto = starts.tolist(), np.searchsorted(ends, np.arange(len(places) + 1)).tolist()
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (total + place, number), ascending in both
    for number in range(1, len(places)):
        place = places[number]
        while places[queue[0][1]] < place - size:
            queue.popleft()
        least, start = queue[0][0] + size - place, queue[0][1]
        for other in starts[upto[number] : upto[number + 1]]:
            if total[other] < least:
                least, start = total[other], other
        least += costs[number]
        total[number], came_from[number] = least, start
        while queue and queue[-1][0] >= least + place:
            queue.pop()
        queue.append((least + place, number))
    cuts, number = [], len(places) - 1
    while number:
        cuts.append(places[number])
        number = came_from[number]
    return cuts[::-1]


@dataclass
class Run:
    """Documents, or the rest of one, that wait to be packed."""

    doc_id: int | None
    ids: np.ndarray
    start: int
    total: int


def _possible_cuts(runs: list[Run], ends: np.ndarray, last: bool) -> tuple[list[int], list[int]]:
    ids = np.concatenate([run.ids for run in runs])
    cost = np.full(len(ids) + 1, -1)
    cost[:: SEQUENCE_TOKENS // 8] = WORD_CUT
    if last:  # the rest of a task is small enough to weigh every place
        cost[-2 * SEQUENCE_TOKENS :] = WORD_CUT
    cost[1:][ends[ids]] = SENTENCE_CUT
    cost[np.cumsum([0] + [len(run.ids) for run in runs])] = 0
    places = np.flatnonzero(cost >= 0)
    return places.tolist(), cost[places].tolist()


def _pieces(runs: list[Run], cuts: list[int], first_sequence: int) -> tuple[list[tuple], list[Run]]:
    """Rows of the sequences that end at ``cuts``, and what is left over."""
    rows, begin, cut = [], 0, 0
    sequence_start = 0
    for number, run in enumerate(runs):
        done = 0
        while done < len(run.ids):
            if cut == len(cuts):
                rest = Run(run.doc_id, run.ids[done:], run.start + done, run.total)
                return rows, [rest, *runs[number + 1 :]]
            length = min(len(run.ids) - done, cuts[cut] - begin - done)
            crc = zlib.crc32(run.ids[done : done + length].astype("<u4").tobytes())
            rows.append((run.doc_id, run.start + done, length, crc, run.total, first_sequence + cut, begin + done - sequence_start))
            done += length
            if begin + done == cuts[cut]:
                sequence_start, cut = cuts[cut], cut + 1
        begin += len(run.ids)
    return rows, []


def packed(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack the subword ids of every document (doc_id, text), each closed by id 1.

    Returns one row per piece: doc_id, start and length (in the document's
    ids), ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset (in the sequence). Null and empty texts are the
    closing id alone; repeated rows and null ids are packed like any others.
    """
    path = vocabulary or vocabulary_path()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords = SubwordIds(path)
        ends = subwords.sentence_ends()
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[Run] = []

        def flush(last: bool) -> pd.DataFrame:
            nonlocal waiting, sequence
            cuts = best_cuts(*_possible_cuts(waiting, ends, last))
            if not last:  # the end of a block is no reason to cut
                cuts = cuts[:-4]
            rows, waiting = _pieces(waiting, cuts, sequence)
            sequence += len(cuts)
            return pd.DataFrame(rows, columns=[name.split()[0] for name in PIECES.split(", ")]).astype({"doc_id": "Int64"})

        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at : at + TEXTS_AT_ONCE]
                texts = [text or "" for text in part["text"]]
                for doc_id, ids in zip(part["doc_id"], subwords.encode(texts)):
                    ids = np.append(ids, np.uint32(END_ID))
                    waiting.append(Run(None if pd.isna(doc_id) else int(doc_id), ids, 0, len(ids)))
                if sum(len(run.ids) for run in waiting) >= BLOCK_TOKENS:
                    yield flush(last=False)
        if waiting:
            yield flush(last=True)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(pack, PIECES)

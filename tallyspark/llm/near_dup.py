"""Near-duplicate documents by one-permutation MinHash.

Each document's set of word shingles is hashed once; the hashes fall into bins
and every bin keeps its least value. Empty bins borrow from a full bin that a
fixed random probe order names (optimal densification). Runs of bins form
bands; documents that agree on a band share a bucket. Each bucket links its
members to one hub, so candidates grow with the members and not with their
pairs; links are confirmed on the full sets. Members that a hub has not linked
are then held against the others of the same hub. What both share with it rules
out nearly every pair, so few more are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.tables import with_row_key, written

BANDS = 48
BAND_ROWS = 5
BINS = BANDS * BAND_ROWS
#: Size of the map that marks the shingles which a member does not share with its hub.
MARKS = 2048
#: Word hashes that a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000

MIX = np.random.default_rng(11).integers(1, 2**63, size=64, dtype=np.uint64) | np.uint64(1)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingle_set(text: str | None, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all ``size``-word shingles; fewer words make one shingle."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    if len(hashes) > REMEMBERED_WORDS:
        hashes.clear()
    coded = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for place in range(width):
        total = (total ^ coded[place : len(coded) - width + 1 + place]) * MIX[place]
        total ^= total >> np.uint64(29)
    return np.unique(total)


@cache
def probe_order() -> np.ndarray:
    """For each bin, the order in which it asks the others for a value."""
    rng = np.random.default_rng(7)
    return np.stack([rng.permutation(BINS) for _ in range(BINS)])


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least value per bin, with empty bins filled from full ones."""
    values = np.zeros(BINS, np.uint64)
    full = np.zeros(BINS, bool)
    bins = (shingles % np.uint64(BINS)).astype(np.int64)[::-1]
    values[bins] = (shingles // np.uint64(BINS))[::-1]  # ascending input: the least is written last
    full[bins] = True
    empty = np.flatnonzero(~full)
    if len(empty):
        order = probe_order()[empty]
        values[empty] = values[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    rows = values.reshape(BANDS, BAND_ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64) * MIX[20]
    for place in range(BAND_ROWS):
        key = (key ^ rows[:, place]) * MIX[30 + place]
        key ^= key >> np.uint64(31)
    return key.view(np.int64)


def _signed(docs: DataFrame, text_col: str, size: int) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text, size, hashes)
                if len(shingles):
                    rows.append((doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), band_keys(signature(shingles))))
                else:
                    rows.append((doc_id, 0, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "bands"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>"
    )


def _compared(pairs: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """Compare the full shingle sets of pairs (a, b).

    Returns a, b, linked (similar enough), and where in the set of ``a`` the
    set of ``b`` agrees: ``agrees`` has one bit per shingle of ``a``, ``other``
    counts the shingles that only ``b`` has and ``other_bits`` marks them in a
    map of ``MARKS`` bits.
    """
    per_cent = round(threshold * 100)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        last, left = (None, None), np.empty(0, np.uint64)
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if last != (row.a, row.text_a):
                    last, left = (row.a, row.text_a), shingle_set(row.text_a, size, hashes)
                right = shingle_set(row.text_b, size, hashes)
                agrees = np.zeros(-len(left) % 64 + len(left), bool)
                agrees[: len(left)] = np.isin(left, right, assume_unique=True)
                marks = np.zeros(MARKS, bool)
                marks[np.setdiff1d(right, left, assume_unique=True) % np.uint64(MARKS)] = True
                both = int(agrees.sum())
                linked = both > 0 and 100 * both >= per_cent * (len(left) + len(right) - both)
                rows.append((row.a, row.b, linked, np.packbits(agrees).view(np.int64), len(right) - both, np.packbits(marks).view(np.int64)))
            yield pd.DataFrame(rows, columns=["a", "b", "linked", "agrees", "other", "other_bits"])

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInPandas(
        compare, "a long, b long, linked boolean, agrees array<long>, other long, other_bits array<long>"
    )


def _overlap_suffices(both: Column, one: Column, other: Column, threshold: float) -> Column:
    """Whether an overlap of ``both`` makes sets of the given sizes similar enough."""
    return both * 100 >= (one + other - both) * round(threshold * 100)


def _with_hubs(buckets: DataFrame) -> DataFrame:
    """Name the hub of each bucket: the member that meets the most others over all buckets.

    In a group of edited copies that is one close to the original, so it links
    most of them at once.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("members"))
    met = buckets.join(sizes, "bucket").groupBy("node").agg(F.sum("members").alias("met"))
    ranked = written(buckets.join(met, "node"))
    hubs = ranked.groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("hub"))
    return ranked.join(hubs, "bucket").select("bucket", "node", "n", F.col("hub.node").alias("hub"))


def _star_pairs(buckets: DataFrame) -> DataFrame:
    """Each bucket's hub (a) with every other member (b).

    Members too long or short to be linked are compared too: what they share
    with the hub shows which of them can be linked with each other.
    """
    return buckets.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()


def _common_bits(left: str, right: str) -> Column:
    return F.aggregate(F.zip_with(left, right, lambda a, b: F.bit_count(a.bitwiseAND(b))), F.lit(0), lambda acc, bits: acc + bits)


def _open_pairs(buckets: DataFrame, compared: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """Pairs that may be similar while their components are still apart.

    Members of a hub's leading component need no pairs among themselves. For
    the others, what both share with the hub bounds what they share with each
    other, so almost no pair within a large group of copies is made.
    """
    sizes = buckets.select("node", "n").distinct()
    seen = compared.select(F.col("a").alias("hub"), F.col("b").alias("node"), "agrees", "other", "other_bits")
    members = written(
        seen.join(sizes, "node").join(labels.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component_id", "node"))
    )
    counted = members.groupBy("hub", "component").agg(F.count("*").alias("members"))
    leading = counted.groupBy("hub").agg(F.max(F.struct("members", "component")).alias("lead"))
    minor = members.join(leading, "hub").where("component != lead.component").select(
        "hub", F.struct("node", "n", "component", "agrees", "other", "other_bits").alias("x")
    )
    common = _common_bits("agrees", "x.agrees")
    # Shingles of one map bit count for one, so those beyond the set bits are added back.
    folded = F.col("other") - _common_bits("other_bits", "other_bits")
    common_other = F.least("other", "x.other", _common_bits("other_bits", "x.other_bits") + folded)
    fits = lambda most: _overlap_suffices(most, F.col("n"), F.col("x.n"), threshold)
    return (
        members.join(minor, "hub")
        .where((F.col("component") != F.col("x.component")) & fits(F.least("n", "x.n")) & fits(common + common_other))
        .select(F.least("node", "x.node").alias("a"), F.greatest("node", "x.node").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: doc_id, n_shingles (size of its set),
    component_id (least doc_id reachable over links, itself included) and kept
    (doc_id = component_id). Texts without a word have an empty set and no
    links. Rows that share a doc_id count as one document with the links of
    all its rows. Rows without a doc_id are never linked: component_id is
    null and kept is true.

    The bands miss a pair at similarity 0.8 with a chance below 1e-8.
    """
    signed = written(_signed(docs, text_col, shingle_words))
    with_set = signed.where("set_key is not null and doc_id is not null")
    # Equal sets form one node, named by their least id, before anything is compared.
    nodes = written(with_set.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")))
    named = written(with_set.select("doc_id", "set_key").join(nodes.select("set_key", "node"), "set_key").select("doc_id", "node").distinct())

    buckets = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high").select("bucket")
    buckets = written(_with_hubs(buckets.join(shared, "bucket", "left_semi")))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    own = named.where("doc_id != node").groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a != b").select("a", "b")
    compared = written(_compared(written(_star_pairs(buckets)), texts, shingle_words, threshold))
    links = own.unionByName(compared.where("linked").select("a", "b"))
    left_open = written(_open_pairs(buckets, compared, connected_components(links), threshold))
    late = written(_compared(left_open, texts, shingle_words, threshold).where("linked").select("a", "b"))
    components = connected_components(links.unionByName(late))

    of_document = named.join(components.withColumnRenamed("id", "node"), "node", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component_id", "node")).alias("component_id")
    )
    return (
        signed.select("doc_id", "n_shingles")
        .join(of_document, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` without near-duplicates: the row of the least doc_id of each group stays.

    Rows are compared by their texts alone, so rows without a doc_id or with a
    repeated one are treated like any others; a row without one stays only
    where its whole group has none. Texts without a word all stay.
    """
    keyed, key = with_row_key(docs)
    groups = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), shingle_words, threshold).select(F.col("doc_id").alias(key), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)
    first = keyed.select(key, "doc_id").join(groups, key).groupBy("component_id").agg(F.min(order).alias("first")).select(f"first.{key}")
    return keyed.join(first, key, "left_semi").select(*docs.columns)

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tallyspark.llm.vector_codes import nearest_entries, vector_codes
from tallyspark.llm.vector_search import BLOCK, BlockIndex, nearest_vectors, products

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error double"


def embeddings(spark, count=300, width=32):
    """Random vectors with ties, repeated rows, unusable vectors and columns named like results."""
    rng = random.Random(5)
    rows = [(n, [rng.choice((-1, 1)) * rng.randrange(64) / 100 for _ in range(width)], rng.choice((1, 2, None)), "x", 0.0) for n in range(count)]
    rows += [rows[50], rows[51], (count, rows[0][1], 1, "x", 0.0), (count + 1, rows[3][1][:20], 2, "x", 0.0)]
    odd = [None, [None, *rows[0][1][1:]], [float("nan"), *rows[0][1][1:]], [float("-inf"), *rows[0][1][1:]]]
    rows += [(1000 + 50 * n, vector, 1, "x", 0.0) for n, vector in enumerate(odd)] + [(None, rows[0][1], 1, "x", 0.0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def usable(table, width=32):
    kept = [(row.vec_id, row.embedding, row.label) for row in table.collect()
            if row.vec_id is not None and row.embedding and all(x is not None and np.isfinite(x) for x in row.embedding)]
    kept.sort(key=lambda row: row[0])
    return [row[0] for row in kept], np.array([[*np.floor(np.float64(row[1]) * 256), *[0] * (width - len(row[1]))] for row in kept], np.int64), [row[2] for row in kept]


def test_nearest_vectors_equal_a_full_comparison(spark):
    table = embeddings(spark)
    ids, vectors, _ = usable(table)
    want = []
    for n in (n for n, own in enumerate(ids) if own % 50 == 0):
        others = sorted((-int(vectors[n] @ vectors[m]), ids[m]) for m in range(len(ids)) if m != n)
        want += [(ids[n], rank, other, -score) for rank, (score, other) in enumerate(others[:5], 1)]
    found = nearest_vectors(table, F.col("vec_id") % 50 == 0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"] and sorted(map(tuple, found.collect())) == sorted(want)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [0.5], 1, "", 0.0), (1, [-1.0], 1, "", 0.0), (2, [1e30], None, "", 0.0)], SCHEMA)
    found = nearest_vectors(few, F.col("vec_id") == 0).collect()
    assert [tuple(row) for row in found] == [(0, 1, 2, 128 << 26), (0, 2, 1, -128 * 256)]
    assert nearest_vectors(few.limit(1), F.lit(True)).count() == nearest_vectors(few.limit(0), F.lit(True)).count() == 0
    assert {row.code for row in vector_codes(few).collect()} == {"00" * 16, "01" + "00" * 15, "02" + "00" * 15}
    assert vector_codes(few.limit(0)).count() == 0


def test_blocks_below_the_kth_score_are_skipped():
    rng = np.random.default_rng(1)
    vectors = rng.integers(0, 9, (BLOCK * 20, 8)) + np.repeat(np.arange(20), BLOCK)[:, None] * 10
    index = BlockIndex(np.arange(len(vectors)), np.arange(len(vectors)), vectors)
    queries = rng.integers(1, 9, (7, 8))
    scores, ids = index.best(np.full(7, -1), queries, 3)
    assert (scores == -np.sort(-(queries @ vectors.T), axis=1)[:, :3]).all() and (ids >= BLOCK * 19).all()
    assert index.scored == 7 * BLOCK
    large = np.full((1, 64), (1 << 26) - 1)
    assert products(large, large)[0, 0] == 64 * ((1 << 26) - 1) ** 2


def test_equal_average_search_equals_a_full_comparison():
    rng = np.random.default_rng(2)
    parts, books = rng.integers(-6, 6, (500, 3, 4)), rng.integers(-6, 6, (3, 16, 4))
    books[:, 9] = books[:, 2]
    found, distance = nearest_entries(parts, books)
    full = ((parts[:, :, None] - books) ** 2).sum(axis=3)
    assert (found == full.argmin(axis=2)).all() and (distance == full.min(axis=2)).all()


def test_codes_equal_a_plain_version(spark):
    table = embeddings(spark)
    ids, vectors, labels = usable(table)
    cut = vectors.reshape(len(ids), 16, 2)
    books = cut[:64].transpose(1, 0, 2).tolist()
    nearest = lambda: [[min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book)) for part, book in zip(row, books)] for row in cut.tolist()]
    for _ in range(2):
        found = nearest()
        for part in range(16):
            for n in range(64):
                near = [cut[row, part] for row in range(len(ids)) if found[row][part][1] == n]
                if near:
                    books[part][n] = [int(total) // len(near) for total in sum(near)]
    found = nearest()
    errors = [sum(error for error, _ in row) for row in found]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    want = [(own, "".join(f"{n:02x}" for _, n in row), error, sum(e for e, other in zip(errors, labels) if other == label), digest)
            for own, row, error, label in zip(ids, found, errors, labels)]
    codes = vector_codes(table)
    assert codes.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, codes.collect())) == sorted(want)

import random
from collections import Counter

from pyspark.sql import functions as F

from tallyspark.llm.decontaminate import RADIUS, contaminated, fingerprints, near_blocks

SYLLABLES = [a + b for a in "bdfgklmnprst" for b in "aeiou"]


def similarity(left, right):
    """Jaccard similarity of two word lists' five-word shingles, repeats included."""
    count = [Counter(tuple(words[n : n + 5]) for n in range(len(words) - 4)) for words in (left, right)]
    both = sum((count[0] & count[1]).values())
    return both / (sum(map(len, (left, right))) - 8 - both)


def test_near_copies_are_found_as_by_a_full_comparison(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices(SYLLABLES, k=3))
    items = {n: [word() for _ in range(rng.randint(12, 150))] for n in range(40)}
    texts = {}
    for n in range(400):
        copy = list(items[n % 40])
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = word()
        texts[n] = [word() for _ in range(rng.randint(0, 60))], copy, [word() for _ in range(rng.randint(0, 60))]
    want = {(n, n % 40) for n, (_, copy, _) in texts.items() if similarity(copy, items[n % 40]) >= 0.8}
    docs = spark.createDataFrame([(n, " ".join(sum(parts, [])), "x") for n, parts in texts.items()], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in contaminated(docs, benchmark).collect()}
    assert len(want) > 150 and found <= want and len(found) >= 0.97 * len(want)
    assert contaminated(docs.limit(0), benchmark).count() == contaminated(docs, benchmark.limit(0)).count() == 0


def test_the_index_misses_no_fingerprint_within_the_radius(spark):
    rng = random.Random(7)
    rows = []
    for n in range(300):
        value = rng.getrandbits(64)
        other = value
        for bit in rng.sample(range(64), RADIUS):
            other ^= 1 << bit
        blocks = lambda x: [(x >> 16 * k & 0xFFFF) + (k << 16) for k in range(4)]
        rows.append((blocks(value), blocks(other)))
    met = spark.createDataFrame(rows, "a array<int>, b array<int>").where(F.arrays_overlap(near_blocks(F.col("a")), "b"))
    assert met.count() == len(rows)
    words = spark.createDataFrame([(1, ["a", "b"]), (2, ["b", "a"])], "n long, words array<string>")
    marks = [row.blocks for row in fingerprints(words, ["n"]).collect()]
    assert marks[0] == marks[1] and [block >> 16 for block in marks[0]] == [0, 1, 2, 3]

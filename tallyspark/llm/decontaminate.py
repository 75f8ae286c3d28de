"""Find benchmark items inside documents.

Windows as long as an item slide over the text; each gets a 64-bit SimHash of
its words. Four blocks of 16 bits index the items. Fingerprints within 15 bits
agree on some block but for three bits, so every item is entered under all
values that close to its blocks, and no item within 15 bits is missed. The
weighted similarity of five-word shingles decides.
Only windows that share a shingle with some item are fingerprinted: all others
have similarity zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tables import written

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Fingerprint bits that may differ.
RADIUS = 15
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
#: Up to so many benchmark shingles, or places found in texts, are sent to every task; more are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits, so punctuation and case don't hide a copy."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def shingles(sequence: Column) -> Column:
    """Hashes of all five-word shingles in order; fewer words have none."""
    places = F.sequence(F.lit(1), F.size(sequence) - SHINGLE_WORDS + 1)
    hashed = F.transform(places, lambda at: F.xxhash64(F.slice(sequence, at, SHINGLE_WORDS)))
    return F.when(F.size(sequence) >= SHINGLE_WORDS, hashed).otherwise(F.array().cast("array<bigint>"))


def fingerprints(windows: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of the column ``words`` for each distinct combination of ``keys``."""
    hashed = windows.select(*keys, F.explode("words").alias("word")).withColumn("hash", F.xxhash64("word"))
    votes = [F.sum(F.shiftright("hash", bit).bitwiseAND(F.lit(1)) * 2 - 1).alias(f"bit{bit}") for bit in range(64)]
    blocks = []
    for block in range(BLOCKS):
        bits = range(block * BLOCK_BITS, (block + 1) * BLOCK_BITS)
        blocks.append(sum((F.when(F.col(f"bit{bit}") > 0, 1 << (bit - bits[0])).otherwise(0) for bit in bits), F.lit(block << BLOCK_BITS)))
    return hashed.groupBy(*keys).agg(*votes).select(*keys, F.array(*blocks).alias("blocks"))


def near_blocks(blocks: Column) -> Column:
    """All block values that differ from one of ``blocks`` in few enough bits to matter."""
    changes = F.filter(F.sequence(F.lit(0), F.lit((1 << BLOCK_BITS) - 1)), lambda bits: F.bit_count(bits) <= RADIUS // BLOCKS)
    return F.flatten(F.transform(blocks, lambda block: F.transform(changes, lambda bits: block.bitwiseXOR(bits))))


def _distance(left: Column, right: Column) -> Column:
    return F.aggregate(F.zip_with(left, right, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda acc, bits: acc + bits)


def weighted_similarity(left: Column, right: Column) -> Column:
    """Jaccard similarity of two lists of shingles, each weighted by how often it occurs."""
    count = lambda values, value: F.size(F.filter(values, lambda other: other == value))
    both = F.aggregate(
        F.array_intersect(left, right), F.lit(0), lambda acc, value: acc + F.least(count(left, value), count(right, value))
    )
    return both / (F.size(left) + F.size(right) - both)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: (doc_id, item_id, similarity), one row per pair.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. An item
    counts as found where a window of its length reaches similarity 0.8.
    Items of fewer than five words and null texts match nothing; repeated rows
    change nothing. Rows without a doc_id are searched too and share the null id.
    """
    items = benchmark.where("text is not null").select("item_id", words(F.col("text")).alias("words")).distinct()
    items = items.withColumn("n_words", F.size("words")).withColumn("shingles", shingles(F.col("words"))).where("size(shingles) > 0")
    index = items.select("n_words", F.posexplode("shingles").alias("item_at", "shingle")).distinct()
    if index.count() <= BROADCAST_ROWS:
        index = F.broadcast(index)

    # Within a struct, null ids are equal to each other in joins.
    texts = docs.where("text is not null").select(F.struct("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    starts = (
        texts.withColumn("words", words(F.col("text")))
        .select("doc_id", "text_key", F.size("words").alias("size"), F.posexplode(shingles(F.col("words"))).alias("at", "shingle"))
        .join(index, "shingle")
        .select("doc_id", "text_key", "n_words", F.greatest(F.lit(0), F.least(F.col("at") - F.col("item_at"), F.col("size") - F.col("n_words"))).alias("start"))
        .distinct()
    )
    places = written(starts.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("n_words", "start")).alias("places")))
    if (places.agg(F.sum(F.size("places"))).first()[0] or 0) <= BROADCAST_ROWS:
        places = F.broadcast(places)
    # Only the few texts with a place are cut into words again. Repeated rows give equal windows.
    windows = (
        texts.join(places, ["doc_id", "text_key"])
        .select("doc_id", words(F.col("text")).alias("words"), F.explode("places").alias("place"))
        .select("doc_id", F.col("place.n_words").alias("n_words"), F.expr("slice(words, place.start + 1, place.n_words)").alias("words"))
    )
    # Equal windows are fingerprinted and compared once, however many documents hold them.
    windows = written(windows.withColumn("window_key", F.xxhash64("words")))
    distinct = windows.groupBy("window_key", "n_words").agg(F.first("words").alias("words"))
    marked = written(fingerprints(distinct, ["window_key", "n_words"]).join(distinct, ["window_key", "n_words"]))
    marked_items = written(fingerprints(items, ["item_id", "n_words"]).withColumnRenamed("blocks", "item_blocks").join(
        items.select("item_id", "n_words", "shingles"), ["item_id", "n_words"]
    ))
    # The index holds thousands of rows for each item, so it carries no words.
    index = written(marked_items.select("item_id", "n_words", F.explode(near_blocks(F.col("item_blocks"))).alias("block")))
    candidates = marked.select("window_key", "n_words", F.explode("blocks").alias("block")).join(index, ["n_words", "block"]).drop("block").distinct()
    found = (
        candidates.join(marked, ["window_key", "n_words"])
        .join(marked_items, ["item_id", "n_words"])
        .where(_distance(F.col("blocks"), F.col("item_blocks")) <= RADIUS)
        .withColumn("similarity", weighted_similarity(shingles(F.col("words")), F.col("shingles")))
        .where(F.col("similarity") >= MIN_SIMILARITY)
        .groupBy("window_key", "n_words", "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    return windows.select("doc_id.doc_id", "window_key", "n_words").join(found, ["window_key", "n_words"]).groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity")
    )

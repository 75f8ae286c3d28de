"""Rule-based document filter with a target-likeness score.

Fixed rules reject texts that are too short or repeat themselves. The rest is
scored by hashed n-grams: how much likelier is the text under the counts of
trusted documents than under those of the whole corpus, per n-gram?
Everything is a per-row expression; the only shuffles are the bounded bucket
counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
#: Hash buckets of the n-gram counts; bounds what is sent to the driver and to tasks.
BUCKETS = 10_000
#: At most so many trusted documents (by hash order of their ids) describe the target.
TRUSTED_DOCUMENTS = 20_000
#: Least mean log-likelihood ratio per n-gram, in nats.
MIN_SCORE = -0.4

TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


def words(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def gram_buckets(text: Column) -> Column:
    """Hash buckets of all single tokens and token pairs (words and runs of symbols)."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))
    return F.transform(
        tokens, lambda token: F.pmod(F.xxhash64(token), F.lit(BUCKETS)).cast("int")
    )


def with_pairs(buckets: Column) -> Column:
    """The buckets of single tokens, then those of neighbouring pairs."""
    pairs = F.zip_with(
        buckets,
        F.slice(buckets, F.lit(2), F.greatest(F.size(buckets) - 1, F.lit(0))),
        lambda left, right: F.pmod(F.xxhash64(left, right), F.lit(BUCKETS)).cast("int"),
    )
    return F.concat(buckets, F.slice(pairs, F.lit(1), F.greatest(F.size(buckets) - 1, F.lit(0))))


def target_weights(docs: DataFrame, trusted_ids: DataFrame) -> list[float]:
    """Log-likelihood ratio of each n-gram bucket: trusted documents against all documents.

    ``trusted_ids`` (doc_id) is cut to TRUSTED_DOCUMENTS ids, so it can be
    sent to every task; the corpus counts cover every document. Both counts
    start at one, so a bucket that neither has seen weighs little.
    """
    chosen = trusted_ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
    marked = docs.select("doc_id", gram_buckets(F.col("text")).alias("single")).join(
        F.broadcast(chosen.withColumn("trusted", F.lit(1))), "doc_id", "left"
    )
    counts = (
        marked.select("trusted", F.explode(with_pairs(F.col("single"))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))
    )
    rows = counts.collect()  # one row per bucket
    all_raw, all_target = sum(row["raw"] for row in rows), sum(row["target"] for row in rows)
    weights = [0.0] * BUCKETS
    for row in rows:
        weights[row["bucket"]] = math.log((row["target"] + 1) / (all_target + BUCKETS)) - math.log((row["raw"] + 1) / (all_raw + BUCKETS))
    return weights


def _repeat_words(hashed: Column, n_words: Column, positions: Column) -> Column:
    """Words inside windows that occur twice or more; ``positions`` are those windows' starts."""
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
    covered = F.aggregate(
        positions,
        start,
        lambda acc, at: F.struct(
            (acc["total"] + at + REPEAT_WINDOW - F.greatest(acc["end"], at)).alias("total"), (at + REPEAT_WINDOW).alias("end")
        ),
        lambda acc: acc["total"],
    )
    return F.when(hashed.isNull(), 0).otherwise(covered).cast("long")


def judged(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Apply the rules to each row of ``docs`` (doc_id, text and any other columns).

    Returns the row as struct ``row`` and, beside it: n_words, word_chars
    (code points in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier line), n_repeat_words (words in eight-word windows found
    twice or more in the text), base_failed (fewer than 20 words, or more than
    30 % of them repeated), score (mean log-likelihood ratio per n-gram, 0
    without n-grams) and kept. Null and empty texts have no words and fail.
    """
    table = F.split(F.lit(",".join(f"{w:.5f}" for w in weights)), ",").cast("array<double>")
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text"), F.lit("")).alias("text")).select(
        "row",
        words(text).alias("words"),
        gram_buckets(text).alias("single"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    count = F.size("words")
    windows = F.transform(
        F.sequence(F.lit(1), count - REPEAT_WINDOW + 1), lambda at: F.xxhash64(F.slice(F.col("words"), at, REPEAT_WINDOW))
    )
    grams = with_pairs(F.col("single"))
    total = F.aggregate(grams, F.lit(0.0), lambda acc, bucket: acc + F.get(table, bucket))
    out = out.select(
        "row",
        count.cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(count > REPEAT_WINDOW, windows).alias("windows"),
        F.when(F.size("single") > 0, total / (2 * F.size("single") - 1)).otherwise(0.0).alias("score"),
    )
    # Only texts with a repeated window pay for finding where it stands.
    placed = F.sort_array(F.transform("windows", lambda value, at: F.struct(value.alias("value"), at.alias("at"))))
    out = out.withColumn("windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    same = lambda step: lambda item, at: F.get("windows", at + step)["value"] == item["value"]
    repeated = F.filter(
        "windows", lambda item, at: F.coalesce(same(-1)(item, at), F.lit(False)) | F.coalesce(same(1)(item, at), F.lit(False))
    )
    positions = F.sort_array(F.transform(repeated, lambda item: item["at"]))
    out = out.withColumn("n_repeat_words", _repeat_words(F.col("windows"), F.col("n_words"), positions)).drop("windows")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= MIN_SCORE))


def accepted(docs: DataFrame, weights: list[float]) -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, unchanged."""
    # The row number stops the optimizer from copying the rules into the filter, term by term.
    numbered = judged(docs, weights).select("row", "kept", F.monotonically_increasing_id().alias("number"))
    return numbered.where("kept and number >= 0").select("row.*")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids that people marked as good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")

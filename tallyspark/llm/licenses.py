"""Find licence notices in documents.

Fixed phrases are found word by word. Whole notices are found by an exact
set-similarity join of text blocks with notice templates. Blocks are single
lines, and the words around each rare template token wherever the lines break,
as notices in source files are usually wrapped. The tokens of a template are
ordered from rare to common over the corpus; a block can only hold the required
share of them if it has one of the rarest few (prefix filter), is long enough
(length filter), and what it has matched so far plus what remains is enough
(positional filter). Survivors are compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Share of a template's distinct words that a block must hold.
MIN_CONTAINMENT = 0.9
#: Words that a wrapped notice may take up, in lengths of its template: comment marks such as ``rem`` stand between.
WRAPPED_LENGTH = 1.25

#: Phrases that name a licence by themselves, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Opening words of common licence notices, and their labels.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    ("cc-by-nc-4.0", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
]


def words(text: Column) -> Column:
    """Lower-case words of ASCII letters and digits and of any other character above ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def token_ranks(docs: DataFrame) -> dict[str, int]:
    """Corpus frequency rank of every template token (0: rarest), from all documents."""
    tokens = sorted({word for _, notice in TEMPLATES for word in notice.split()})
    found = docs.select(F.explode(F.array_intersect(words(F.col("text")), _strings(tokens))).alias("token")).groupBy("token").count()
    counts = {row["token"]: row["count"] for row in found.collect()}  # at most one row per template token
    return {token: rank for rank, token in enumerate(sorted(tokens, key=lambda t: (counts.get(t, 0), t)))}


def _wrapped_width(notice: str) -> int:
    return math.ceil(WRAPPED_LENGTH * len(notice.split()))


def _containment(blocks: Column, ranked: list[str], width: int | None = None) -> Column:
    """Largest share of the template's tokens that a block holds, or 0 below the threshold.

    With ``width``, they must stand within so many neighbouring words of it.
    """
    need = math.ceil(MIN_CONTAINMENT * len(ranked))
    prefix = ranked[: len(ranked) - need + 1]
    half = ranked[: max(len(prefix), len(ranked) // 2)]
    candidates = F.filter(
        blocks,
        lambda block: (F.size(block) >= need)
        & F.arrays_overlap(block, _strings(prefix))
        & (F.size(F.array_intersect(block, _strings(half))) + (len(ranked) - len(half)) >= need),
    )
    share = lambda block: F.size(F.array_intersect(block, _strings(ranked))) / len(ranked)
    if width is None:
        shares = F.transform(candidates, share)
    else:
        starts = lambda block: F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(block) - width + 1))
        shares = F.transform(candidates, lambda block: F.array_max(F.transform(starts(block), lambda at: share(F.slice(block, at, width)))))
    best = F.coalesce(F.array_max(shares), F.lit(0.0))
    return F.when(best >= need / len(ranked), best).otherwise(0.0)


def license_scan(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document (doc_id, text).

    Returns per row: doc_id, n_words, n_base (places of the fixed phrases),
    first_word and last_word (least and greatest start among them, counted
    from 0; null without one), base_labels, labels (also those of matching
    notices; both distinct, sorted and comma-joined) and score (greatest share
    of a notice found; 1 where a phrase stands, 0 without a label). Null and
    empty texts have no words and no labels.
    """
    ranks = token_ranks(docs)
    lines = F.split(F.lower(F.coalesce(F.col("text"), F.lit(""))), "\n")
    rarest = sorted({
        token
        for _, notice in TEMPLATES
        for tokens in [sorted(set(notice.split()), key=ranks.get)]
        for token in tokens[: len(tokens) - math.ceil(MIN_CONTAINMENT * len(tokens)) + 1]
    })
    # One pattern drops almost every line before it is cut into words.
    pattern = "|".join(rarest)
    candidates = F.transform(F.filter(lines, lambda line: line.rlike(pattern)), lambda line: F.array_distinct(F.array_remove(F.split(line, SEPARATORS), "")))
    reach = max(_wrapped_width(notice) for _, notice in TEMPLATES) - 1
    places = F.array_compact(F.transform("words", lambda word, at: F.when(word.isin(rarest), at + 1)))
    around = lambda at: F.slice("words", F.greatest(F.lit(1), at - reach), F.least(at - 1, F.lit(reach)) + 1 + reach)
    blocks = F.when(F.arrays_overlap("words", _strings(rarest)), F.transform(places, around)).otherwise(F.array().cast("array<array<string>>"))
    out = docs.select("doc_id", words(F.col("text")).alias("words"), candidates.alias("lines"))
    out = out.select("doc_id", "lines", blocks.alias("blocks"), F.size("words").cast("long").alias("n_words"), F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("flat"))

    spaces = lambda part: (F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))).cast("long")
    counts, firsts, lasts, base = [], [], [], []
    for phrase, label in PHRASES.items():
        here = F.contains(F.col("flat"), F.lit(f" {phrase} "))
        counts.append(F.when(here, F.regexp_count("flat", F.lit(f"(?<= ){phrase}(?= )"))).otherwise(0))
        firsts.append(F.when(here, spaces(F.substring_index("flat", f" {phrase} ", 1))))
        lasts.append(F.when(here, F.col("n_words") - spaces(F.substring_index("flat", f" {phrase} ", -1)) - len(phrase.split())))
        base.append(F.when(here, F.lit(label)))
    notices = []
    for label, notice in TEMPLATES:
        ranked = sorted(set(notice.split()), key=ranks.get)
        notices.append((label, F.greatest(_containment(F.col("lines"), ranked), _containment(F.col("blocks"), ranked, _wrapped_width(notice)))))
    some = (F.size("lines") > 0) | (F.size("blocks") > 0)
    out = out.withColumn("shares", F.when(some, F.array(*[share for _, share in notices])))
    labels = F.transform("shares", lambda share, at: F.when(share > 0, F.get(_strings([label for label, _ in notices]), at)))
    joined = lambda values: F.array_join(F.array_sort(F.array_distinct(F.array_compact(values))), ",")
    return out.select(
        "doc_id",
        "n_words",
        sum(counts[1:], counts[0]).cast("long").alias("n_base"),
        F.least(*firsts).alias("first_word"),
        F.greatest(*lasts).alias("last_word"),
        joined(F.array(*base)).alias("base_labels"),
        joined(F.concat(F.array(*base), F.coalesce(labels, F.array().cast("array<string>")))).alias("labels"),
        F.when(F.coalesce(*base).isNotNull(), 1.0).otherwise(F.coalesce(F.array_max("shares"), F.lit(0.0))).alias("score"),
    )

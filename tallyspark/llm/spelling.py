"""Spelling variants: words that differ by one letter, linked to their common form.

For a set of words, a bit-sliced position index keeps one bitset per (position,
letter): bit w is set where word w has that letter there. A word is looked up
letter by letter, for all words of the set at once: one bitset holds those that
agree so far, three more those that agree but for one replaced, missing or added
letter, the last two read at shifted positions.

Words one letter apart agree on their first or their second half, so only words
with a half in common are put into one set. Halves shared by very many words are
dealt to several sets, each of bounded size, that together hold every pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tables import written

LETTERS = "A-Za-zÀ-ÿ"
#: Letters of one set of words, which bounds the memory of a lookup.
SET_LETTERS = 1 << 17
#: Words looked up at once.
AT_ONCE = 256


def document_words(docs: DataFrame, min_letters: int = 7) -> DataFrame:
    """Each run of at least ``min_letters`` letters in the texts, as ``word`` beside the columns of ``docs``.

    A-Z become lower case. Rows without such a run, null texts included, give no rows.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    return docs.select(*[F.col(name) for name in docs.columns if name not in ("text", "word")], F.explode(runs).alias("word"))


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


class PositionIndex:
    """Finds words one letter apart among words of ``letters`` or one more letters.

    With ``first_half`` it finds those that share their first ``letters // 2``
    letters, else those that share only the rest; so no pair is found twice.
    """

    def __init__(self, words: np.ndarray, letters: int, first_half: bool):
        self.letters, self.first_half = letters, first_half
        table = self._table(words)
        self.alphabet = np.unique(table)
        codes = np.searchsorted(self.alphabet, table)
        known = np.arange(len(self.alphabet) + 1)
        # The last row of each position stands for letters that no word has.
        self.places = np.stack([_packed(column == known[:, None]) for column in codes.T])
        longer = table[:, letters] != 0
        self.short, self.long = _packed(~longer), _packed(longer)

    def _table(self, words: np.ndarray) -> np.ndarray:
        width = self.letters + 1
        return words.astype(f"U{width}").view(np.uint32).reshape(len(words), width)

    def near(self, words: np.ndarray, longer: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number in ``words``, number of an indexed word) one letter apart.

        All ``words`` have ``letters`` letters, or one more if ``longer``.
        """
        table = self._table(words)
        codes = np.searchsorted(self.alphabet, table)
        codes[self.alphabet[np.minimum(codes, len(self.alphabet) - 1)] != table] = len(self.alphabet)
        half = self.letters // 2
        agree = np.repeat((self.short | self.long)[None], len(words), axis=0)
        replaced, missing, added = np.zeros_like(agree), np.zeros_like(agree), np.zeros_like(agree)
        start = agree
        for n in range(self.letters + longer):
            here = self.places[n][codes[:, n]]
            free = agree if (n >= half) == self.first_half else np.uint64(0)
            if longer:
                before = self.places[n - 1][codes[:, n]] if n else np.uint64(0)
                added = added & before | free
            else:
                after = self.places[n + 1][codes[:, n]]
                missing = (missing | free) & after
                replaced = replaced & here | free & ~here
            agree = agree & here
            if n == half - 1:
                start = agree
        if longer:
            found = added & self.short
        else:
            found = replaced & self.short | (missing | agree if self.first_half else missing) & self.long
        if not self.first_half:
            found &= ~start
        row, place = np.nonzero(found)
        hit, bit = np.nonzero(np.unpackbits(found[row, place][:, None].view(np.uint8), axis=1, bitorder="little"))
        return row[hit], place[hit] * 64 + bit


def _near_words(group: pd.DataFrame) -> pd.DataFrame:
    """For each word of a set that asks, how many answer and the most frequent of them."""
    letters, first_half = int(group["letters"].iat[0]), bool(group["first_half"].iat[0])
    asking = group[group["asks"]]
    indexed = group[group["answers"]].sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words, names = asking["word"].to_numpy(str), indexed["word"].to_numpy()
    count = np.zeros(len(asking), np.int64)
    best = np.full(len(asking), len(indexed))
    if len(indexed):
        index = PositionIndex(names.astype(str), letters, first_half)
        for longer in (False, True):
            own = np.flatnonzero((np.char.str_len(words) > letters) == longer)
            for start in range(0, len(own), AT_ONCE):
                chunk = own[start : start + AT_ONCE]
                row, place = index.near(words[chunk], longer)
                np.add.at(count, chunk[row], 1)
                np.minimum.at(best, chunk[row], place)
    form_n = pd.Series(np.append(indexed["n"].to_numpy(), 0)[best], dtype="Int64").where(best < len(indexed))
    return pd.DataFrame({
        "word": asking["word"].to_numpy(), "n": asking["n"].to_numpy(), "n_near": count, "form": np.append(names, None)[best], "form_n": form_n,
    })


def _halves(word: str, min_letters: int) -> Column:
    """The sets a word belongs to: with words as long or one letter longer, and with those one shorter."""
    size = F.length(word)

    def of(letters: Column, first_half: bool) -> Column:
        half = F.floor(letters / 2).cast("int")
        text = F.substring(word, F.lit(1), half) if first_half else F.substring(word, size - (letters - half) + 1, letters - half)
        return F.struct(letters.alias("letters"), F.lit(first_half).alias("first_half"), text.alias("half"))

    own = [of(size, True), of(size, False)]
    return F.when(size > min_letters, F.array(*own, of(size - 1, True), of(size - 1, False))).otherwise(F.array(*own))


def _sets(counted: DataFrame, min_letters: int, set_letters: int) -> DataFrame:
    """Rows (word, n, asks, answers) under the key of every set that a word belongs to.

    Rare halves of one length share sets. A half with more words than a set
    holds gets sets of its own: its words are dealt to parts, and each pair of
    parts meets in one set, where one part asks and the other answers.
    """
    kind = ["letters", "first_half"]
    rows = counted.select("word", "n", F.inline(_halves("word", min_letters)))
    sizes = written(rows.groupBy(*kind, "half").agg(F.count("*").alias("words")))
    all_words = sizes.groupBy(*kind).agg(F.sum("words").alias("all_words"))
    room = F.greatest(F.lit(1), F.floor(F.lit(set_letters) / F.col("letters")))
    parts = F.ceil(F.col("words") / room).cast("int")
    part = F.pmod(F.xxhash64("word"), parts).cast("int")
    others = F.sequence(F.lit(0), parts - 1)
    asks = F.transform(others, lambda x: F.struct(part.alias("asking"), x.alias("answering"), F.lit(True).alias("asks"), (x == part).alias("answers")))
    answers = F.transform(
        F.filter(others, lambda x: x != part),
        lambda x: F.struct(x.alias("asking"), part.alias("answering"), F.lit(False).alias("asks"), F.lit(True).alias("answers")),
    )
    frequent = parts > 1
    return (
        rows.join(sizes, [*kind, "half"]).join(all_words, kind)
        .select(
            "word", "n", *kind, F.when(frequent, F.col("half")).alias("own_half"),
            F.when(~frequent, F.pmod(F.xxhash64("half"), F.ceil(F.col("all_words") / room))).alias("lot"),
            F.inline(F.concat(asks, answers)),
        )
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the last form, twice as far each time."""
    reached = written(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, min_letters: int = 7, min_count: int = 2, times: int = 10, set_letters: int = SET_LETTERS) -> DataFrame:
    """Link every word to the form it is probably a variant of.

    ``words`` has one row per occurrence. Words with fewer than ``min_letters``
    letters or ``min_count`` occurrences (n), null ones included, are left out.
    Two words are near if exactly one letter is added, dropped or replaced. A
    word's form is the most frequent near word (on a tie the first in code-point
    order), if that occurs at least ``times`` times as often.

    Returns word, form (or null), root (the last form when forms are followed;
    the word itself without one), n, n_near (its near words) and form_n. No
    words give no rows. ``times`` must be over 1, so that forms make no circle.
    """
    if times <= 1:
        raise ValueError("times must be over 1")
    counted = written(
        words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    )
    sets = _sets(counted, min_letters, set_letters)
    partial = sets.groupBy("letters", "first_half", "own_half", "lot", "asking", "answering").applyInPandas(
        _near_words, "word string, n long, n_near long, form string, form_n long"
    )
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("order"), "form")))
    near = partial.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    enough = -F.col("best.order") >= F.col("n") * times
    linked = written(near.select(
        "word", F.when(enough, F.col("best.form")).alias("form"), "n", "n_near", F.when(enough, -F.col("best.order")).alias("form_n")
    ))
    roots = _roots(linked.where("form is not null"))
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

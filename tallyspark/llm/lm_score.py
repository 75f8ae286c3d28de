"""Log-probability of documents under a small causal self-attention model.

The model reads subword ids in overlapping windows. From the state of its
attention layer it predicts the next id in two steps: first a class, which is
the id itself for frequent ones, then, for the others, a group of ids with
similar spelling. Within both, an id has its share of the counts. The weights
are fitted to all training texts: tasks fit groups of them side by side, and
their weights are averaged after each round.
Beside it stands a smoothed unigram score over words. Word counts come from
every training document; only the most frequent words are sent to the tasks,
all others are joined by shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.subwords import SubwordIds, vocabulary_path
from tallyspark.llm.tables import written

#: One document in so many is held out of all counts and fits.
HELD_OUT_OF = 10
#: Words whose counts are sent to every task.
FREQUENT_WORDS = 100_000
#: Texts that one task fits together.
FIT_GROUP = 600
#: Averages of the fitted weights. A large corpus is dealt over the rounds, a small one is read in each.
FIT_ROUNDS = 5
#: Frequent ids have a class of their own; the others share 32 by frequency and word end.
CLASSES = 192
OWN_CLASS = CLASSES - 32
#: Groups of ids by spelling, and one for the ids with a class of their own.
SPELLINGS = 65
WIDTH = 32
WINDOW = 64
#: New tokens per window; the ones before them are context only.
STRIDE = 48
WINDOWS_AT_ONCE = 96
END_ID = 1
SMOOTHING = 0.1
TEXTS_AT_ONCE = 200
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000


@dataclass(frozen=True)
class Folding:
    """How ids are split into classes and spellings. The id one past the last stands for a text's opening."""

    classes: np.ndarray  # of each id
    spellings: np.ndarray  # of each id
    class_logs: np.ndarray  # log share of each class
    spelling_logs: np.ndarray  # class x spelling: log share within the class
    own_logs: np.ndarray  # log share of each id within its class and spelling


@dataclass(frozen=True)
class AttentionModel:
    folding: Folding
    weights: dict[str, np.ndarray]


def folded(counts: np.ndarray, ends_word: np.ndarray, by_spelling: np.ndarray) -> Folding:
    """Fold ids by their counts (all above zero), word ends and alphabetical order."""
    order = np.argsort(-counts, kind="stable")
    classes = np.zeros(len(counts), np.int64)
    classes[order[:OWN_CLASS]] = np.arange(OWN_CLASS)
    rest = order[OWN_CLASS:]
    level = np.minimum(15, (np.log2(np.arange(len(rest)) / 16 + 1) * 1.4).astype(np.int64))
    classes[rest] = OWN_CLASS + 2 * level + ends_word[rest]
    spellings = np.zeros(len(counts), np.int64)
    shared = by_spelling[classes[by_spelling] >= OWN_CLASS]
    upto = np.cumsum(counts[shared])
    spellings[shared] = 1 + np.minimum(SPELLINGS - 2, (upto / upto[-1:] * (SPELLINGS - 1)).astype(np.int64))
    cells = np.bincount(classes * SPELLINGS + spellings, weights=counts, minlength=CLASSES * SPELLINGS).reshape(CLASSES, SPELLINGS)
    totals = cells.sum(axis=1)
    logs = lambda shares: np.log(np.maximum(shares, 1e-20)).astype(np.float32)
    return Folding(np.append(classes, CLASSES), np.append(spellings, 0), logs(totals / totals.sum()),
                   logs(cells / np.maximum(totals, 1e-30)[:, None]), np.log(counts / cells[classes, spellings]))


def windows_of(ids: np.ndarray, opening: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets and a mask of the targets that each window scores.

    The id ``opening`` stands before a text. Every token is a scored target exactly once.
    """
    starts = np.arange(0, max(1, len(ids) - (WINDOW - STRIDE)), STRIDE)
    places = starts[:, None] + np.arange(WINDOW)
    real = places < len(ids)
    shifted = np.concatenate([[opening], ids]).astype(np.int64)
    inputs = shifted[np.where(real, places, 0)]
    targets = shifted[np.where(real, places + 1, 1)]
    real[1:, : WINDOW - STRIDE] = False
    return inputs, targets, real


CAUSAL = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)


def embedded(weights: dict[str, np.ndarray], folding: Folding, inputs: np.ndarray) -> np.ndarray:
    return weights["token"][folding.classes[inputs]] + weights["spelling"][folding.spellings[inputs]] + weights["place"]


def attend(weights: dict[str, np.ndarray], x: np.ndarray) -> tuple[np.ndarray, ...]:
    """One masked attention layer over a batch of embedded windows."""
    query, key, value = x @ weights["query"], x @ weights["key"], x @ weights["value"]
    chances = query @ key.transpose(0, 2, 1)
    chances += CAUSAL
    chances -= chances.max(axis=2, keepdims=True)
    np.exp(chances, out=chances)
    chances /= chances.sum(axis=2, keepdims=True)
    return query, key, value, chances, x + chances @ value


def scored_states(weights: dict[str, np.ndarray], x: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The last result of ``attend`` where a window scores targets; ``opens`` marks the first windows of texts.

    Goes by blocks of places: each sees only the keys up to its own end, and
    the first block is context only in all but the first window of a text.
    """
    flat = x.reshape(-1, x.shape[-1])
    query, key = ((flat @ weights[name]).reshape(x.shape) for name in ("query", "key"))
    # A last column of ones sums the weights of the values.
    value = np.concatenate([(flat @ weights["value"]).reshape(x.shape), np.ones((*x.shape[:2], 1), np.float32)], axis=2)
    key, x, block = key.transpose(0, 2, 1), x.copy(), WINDOW - STRIDE
    for start in range(0, WINDOW, block):
        rows, end = slice(None) if start else opens, start + block
        chances = query[rows, start:end] @ key[rows, :, :end]
        if not within_range(chances):
            chances += CAUSAL[start:end, :end]
            chances -= chances.max(axis=2, keepdims=True)
        np.exp(chances, out=chances)
        chances[:, :, start:] *= CAUSAL[:block, :block] == 0
        sums = chances @ value[rows, :end]
        x[rows, start:end] += sums[:, :, :-1] / sums[:, :, -1:]
    return x


def within_range(scores: np.ndarray) -> bool:
    """Whether sums over exp(scores) stay well within the range of single precision."""
    return scores.max(initial=0) < 60 and scores.min(initial=0) > -60


def first_weights() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(5)
    small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    return {"token": small(CLASSES + 1, WIDTH), "spelling": small(SPELLINGS, WIDTH), "place": small(WINDOW, WIDTH), "query": small(WIDTH, WIDTH),
            "key": small(WIDTH, WIDTH), "value": small(WIDTH, WIDTH), "class_out": np.zeros((WIDTH, CLASSES), np.float32),
            "spelling_out": np.zeros((WIDTH, SPELLINGS), np.float32)}


def chances_of(scores: np.ndarray) -> np.ndarray:
    """Softmax over the last axis, in place."""
    scores -= scores.max(axis=-1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=-1, keepdims=True)
    return scores


def summed_rows(rows: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """A table of ``size`` rows: at each place the sum of the rows that belong there."""
    order = np.argsort(places, axis=None, kind="stable")
    found, starts = np.unique(places.ravel()[order], return_index=True)
    sums = np.zeros((size, rows.shape[-1]), rows.dtype)
    sums[found] = np.add.reduceat(rows.reshape(-1, rows.shape[-1])[order], starts)
    return sums


def fitted_weights(weights: dict[str, np.ndarray], texts: list[np.ndarray], folding: Folding, seed: int, steps: int = 100, rate: float = 0.01,
                   batch: int = 32) -> dict[str, np.ndarray]:
    """Fit the model further to lists of ids with Adam, by its written-out gradient.

    Every window is read equally often: once, or more where that gives less than ``steps`` steps.
    """
    rng = np.random.default_rng(seed)
    inputs, targets, real = (np.concatenate(parts) for parts in zip(*(windows_of(text, len(folding.classes) - 1) for text in texts)))
    first = {name: np.zeros_like(value) for name, value in weights.items()}
    second = {name: np.zeros_like(value) for name, value in weights.items()}
    order = np.concatenate([rng.permutation(len(inputs)) for _ in range(-(-steps * batch // len(inputs)))])
    for step, at in enumerate(range(0, len(order), batch), 1):
        chosen = order[at : at + batch]
        tokens, mask = inputs[chosen], real[chosen]
        classes, spellings = folding.classes[targets[chosen]][mask], folding.spellings[targets[chosen]][mask]
        x = embedded(weights, folding, tokens)
        query, key, value, chances, states = attend(weights, x)
        hidden, shared = states[mask], np.flatnonzero(spellings)
        guess = chances_of(hidden @ weights["class_out"] + folding.class_logs)
        guess[np.arange(len(guess)), classes] -= 1
        closer = chances_of(hidden[shared] @ weights["spelling_out"] + folding.spelling_logs[classes[shared]])
        closer[np.arange(len(closer)), spellings[shared]] -= 1
        guess /= max(1, len(hidden))
        closer /= max(1, len(hidden))
        slope = guess @ weights["class_out"].T
        slope[shared] += closer @ weights["spelling_out"].T
        d_states = np.zeros_like(states)
        d_states[mask] = slope
        d_chances = d_states @ value.transpose(0, 2, 1)
        d_value = chances.transpose(0, 2, 1) @ d_states
        d_scores = chances * (d_chances - (d_chances * chances).sum(axis=2, keepdims=True))
        d_query, d_key = d_scores @ key, d_scores.transpose(0, 2, 1) @ query
        d_x = d_states + d_query @ weights["query"].T + d_key @ weights["key"].T + d_value @ weights["value"].T
        d_token = summed_rows(d_x, folding.classes[tokens], CLASSES + 1)
        d_spelling = summed_rows(d_x, folding.spellings[tokens], SPELLINGS)
        over = lambda left, right: left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])
        gradient = {"token": d_token, "spelling": d_spelling, "place": d_x.sum(axis=0), "query": over(x, d_query), "key": over(x, d_key),
                    "value": over(x, d_value), "class_out": over(hidden, guess), "spelling_out": over(hidden[shared], closer)}
        for name, slope in gradient.items():
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.99 * second[name] + 0.01 * slope**2
            weights = weights | {name: weights[name] - rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)}
    return {name: value.astype(np.float32) for name, value in weights.items()}


def log_softmax_at(scores: np.ndarray, logs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Log of the softmax of ``scores + logs`` at one place a row; overwrites ``scores``."""
    rows = np.arange(len(scores))
    wanted = scores[rows, places] + logs[places]
    if within_range(scores):
        return wanted - np.log(np.exp(scores, out=scores) @ np.exp(logs))
    scores += logs
    most = scores.max(axis=1)
    scores -= most[:, None]
    return wanted - most - np.log(np.exp(scores, out=scores).sum(axis=1))


def log_chances(model: AttentionModel, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Log chance of each target id after the state before it."""
    folding = model.folding
    classes, spellings = folding.classes[targets], folding.spellings[targets]
    logs = folding.own_logs[targets] + log_softmax_at(states @ model.weights["class_out"], folding.class_logs, classes)
    shared = np.flatnonzero(spellings)
    classes, spellings = classes[shared], spellings[shared]
    scores = states[shared] @ model.weights["spelling_out"] + folding.spelling_logs[classes]
    logs[shared] += log_softmax_at(scores, np.zeros(SPELLINGS, np.float32), spellings)
    return logs


def model_scores(model: AttentionModel, texts: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each list of ids; windows of many texts share a batch."""
    scores = np.zeros(len(texts))
    inputs, targets, real = (np.concatenate(parts) for parts in zip(*(windows_of(ids, len(model.folding.classes) - 1) for ids in texts)))
    owner = np.repeat(np.arange(len(texts)), [max(1, -(-(len(ids) - (WINDOW - STRIDE)) // STRIDE)) for ids in texts])
    for at in range(0, len(inputs), WINDOWS_AT_ONCE):
        part = slice(at, at + WINDOWS_AT_ONCE)
        mask = real[part]
        states = scored_states(model.weights, embedded(model.weights, model.folding, inputs[part]), mask[:, 0])[mask]
        logs = log_chances(model, states, targets[part][mask])
        scores += np.bincount(owner[part].repeat(mask.sum(axis=1)), weights=logs, minlength=len(texts)) / math.log(10)
    return scores


def _words(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end (the empty word)."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), b""]


def word_counts(docs: DataFrame) -> DataFrame:
    """Count (word, uses) over ``text``; the empty word counts the texts themselves."""
    text = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.concat(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), F.array(F.lit("")))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("uses"))


def id_counts(encoded: DataFrame, size: int) -> np.ndarray:
    """Uses of each of ``size`` subword ids over ``ids``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses = np.zeros(size, np.int64)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                uses += np.bincount(np.frombuffer(b"".join(batch["ids"].iloc[at : at + TEXTS_AT_ONCE]), np.uint32), minlength=size)
        found = np.flatnonzero(uses)
        yield pd.DataFrame({"id": found, "uses": uses[found]})

    counts = np.zeros(size)
    for row in encoded.select("ids").mapInPandas(count, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses")).collect():
        counts[row["id"]] = row["uses"]
    return counts


def corpus_weights(training: DataFrame, n_texts: int, folding: Folding) -> dict[str, np.ndarray]:
    """Fit the model to all ``n_texts`` training texts (doc_id, ids), in groups."""
    shares = max(1, min(FIT_ROUNDS, n_texts // FIT_GROUP))
    groups = max(1, round(n_texts / shares / FIT_GROUP))
    place = F.xxhash64("doc_id", "ids")
    dealt = training.select("ids", place.alias("place"), F.pmod(place, F.lit(shares)).alias("share"),
                            F.pmod(F.xxhash64(place), F.lit(groups)).cast("int").alias("part"))
    weights = first_weights()
    shared = training.sparkSession.sparkContext.broadcast(folding)
    for step in range(FIT_ROUNDS):

        def fit(group: pd.DataFrame) -> pd.DataFrame:
            texts = [np.frombuffer(ids, np.uint32) for ids in group.sort_values("place")["ids"]]
            found = fitted_weights(weights, texts, shared.value, seed=step * groups + int(group["part"].iloc[0]), rate=0.01 / (1 + step / 2))
            return pd.DataFrame({"weights": [np.concatenate([value.ravel() for value in found.values()])]})

        turn = dealt.where(F.col("share") == step % shares).drop("share")
        fitted = turn.groupBy("part").applyInPandas(fit, "weights array<float>").select(F.posexplode("weights").alias("at", "weight"))
        means = np.array([row["mean"] for row in fitted.groupBy("at").agg(F.avg("weight").alias("mean")).orderBy("at").collect()], np.float32)
        if len(means):
            ends = np.cumsum([value.size for value in weights.values()])[:-1]
            weights = {name: part.reshape(value.shape) for (name, value), part in zip(weights.items(), np.split(means, ends))}
    return weights


def corpus_model(training: DataFrame, n_texts: int, vocabulary: str) -> AttentionModel:
    """Learn the model from encoded texts (doc_id, ids)."""
    subwords = SubwordIds(vocabulary)
    ends_word = subwords.word_ends()
    ends_word[END_ID] = True
    folding = folded(id_counts(training, subwords.size) + 0.5, ends_word, subwords.by_spelling())
    return AttentionModel(folding, corpus_weights(training, n_texts, folding))


def language_model_scores(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Score every document (doc_id, text) with the attention model and the unigram counts.

    Both learn from the documents outside the held-out tenth (by the checksum
    of the id; a null id is never held out). Returns per row: doc_id, held_out,
    n_tokens (words and the end), n_known (those seen in training),
    train_tokens, base_score (unigram log10 probability) and score (the
    model's). Null and empty texts consist of the end alone; repeated rows each
    get their own score.
    """
    path = vocabulary or vocabulary_path()
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_OF == 0, F.lit(False))
    training = docs.where(~held_out)
    counts = written(word_counts(training))
    total, distinct = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("uses"), "word").limit(FREQUENT_WORDS).collect()
    frequent = {row["word"]: row["uses"] for row in top}
    texts_counted = frequent.get("", 0)
    scale = math.log10(total + SMOOTHING * (distinct + 1))
    shared = docs.sparkSession.sparkContext.broadcast({word.encode(): math.log10(uses + SMOOTHING) for word, uses in frequent.items()})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        subwords = SubwordIds(path, REMEMBERED_WORDS)
        key = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at : at + TEXTS_AT_ONCE]
                texts = [text or "" for text in part["text"]]
                rows = []
                for text, ids in zip(texts, subwords.encode(texts)):
                    words = _words(text)
                    logs = list(map(known.get, words))
                    rare = [word.decode() for word, log in zip(words, logs) if log is None]
                    rows.append((key, len(words), sum(log for log in logs if log is not None), rare, np.append(ids, np.uint32(END_ID)).tobytes()))
                    key += 1
                out = pd.DataFrame(rows, columns=["row", "n_tokens", "frequent_sum", "rare", "ids"])
                yield out.assign(doc_id=part["doc_id"].array, held_out=part["held_out"].array)

    encoded = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text").mapInPandas(
        encode, "row long, n_tokens long, frequent_sum double, rare array<string>, ids binary, doc_id long, held_out boolean"
    ))
    model = docs.sparkSession.sparkContext.broadcast(corpus_model(encoded.where("not held_out").select("doc_id", "ids"), texts_counted, path))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at : at + TEXTS_AT_ONCE]
                yield part.drop(columns="ids").assign(score=model_scores(model.value, [np.frombuffer(ids, np.uint32) for ids in part["ids"]]))

    scored = written(encoded.select("row", "doc_id", "held_out", "n_tokens", "frequent_sum", F.size("rare").alias("n_rare"), "ids").mapInPandas(
        score, "row long, doc_id long, held_out boolean, n_tokens long, frequent_sum double, n_rare int, score double"
    ))
    rare = (
        encoded.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(F.count("uses").alias("known"), F.sum(F.log10(F.coalesce("uses", F.lit(0)) + SMOOTHING)).alias("rare_sum"))
    )
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_sum") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        "score",
    )

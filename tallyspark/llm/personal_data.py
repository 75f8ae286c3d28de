"""Find and mask personal data in documents.

Fixed patterns find e-mail and IP addresses, card and phone numbers. A
skip-chain conditional random field then labels the tokens that the patterns
left: neighbouring tokens share potentials, and so do repeated mentions of the
same number or address anywhere in the document, so a phone number that is
written out once is also found where only its last digits are repeated. Loopy
belief propagation makes the labels of a document agree.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
Span = tuple[int, int, int]  # start, place in KINDS, end

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CANDIDATE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
EDGE_MARKS = ".,;:!?()[]{}<>\"'"
#: A token of digit groups, and what may stand between two such tokens of one number.
DIGIT_GROUPS = re.compile(r"\+?[0-9().-]+")
JOINT = re.compile(r"[ ()-]{1,4}")
#: Digits that two mentions of a number must share, and the most that one number has.
SHARED_DIGITS = 7
MOST_DIGITS = 19

#: Least marginal probability of a span that the patterns did not find.
MIN_MARGINAL = 0.9
SWEEPS = 12


def luhn_valid(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by start, then kind; no two of a kind overlap."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    if re.search("[0-9]", text):
        for match in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
                spans.append((match.start(), 1, match.end()))
        for match in CARD.finditer(text):
            digits = digits_of(match[0])
            if 14 <= len(digits) <= 19 and luhn_valid(digits):
                spans.append((match.start(), 2, match.end()))
        for match in PHONE.finditer(text):
            if 10 <= len(digits_of(match[0])) <= 15:
                spans.append((match.start(), 3, match.end()))
    return sorted(spans)


@dataclass
class Graph:
    """Candidates of a document: tokens with an @, and numbers of at least four digits, also where written in groups."""

    spans: list[tuple[int, int]]
    labels: np.ndarray  # from the patterns; 0 where they found nothing
    features: np.ndarray
    chain: np.ndarray  # pairs of neighbouring tokens
    skip: np.ndarray  # pairs of successive mentions of the same value


def token_features(token: str) -> list[float]:
    digits = digits_of(token)
    size = len(digits)
    letters = any(char.isalpha() for char in token)
    return [1, "@" in token, token.startswith("+"), letters, 4 <= size < 7, 7 <= size < 10, 10 <= size < 14, 14 <= size < 20,
            14 <= size < 20 and luhn_valid(digits), token.count(".") == 3, "-" in token]


N_FEATURES = len(token_features("0"))


def mention_key(token: str) -> str:
    """What two mentions of the same value have in common."""
    return token.lower() if "@" in token else digits_of(token)[-SHARED_DIGITS:]


def graph_of(text: str, found: list[Span]) -> Graph:
    """Join the groups of each number and link what is near or repeated.

    A number ends where it repeats an earlier one, or after a token that is
    long enough by itself. Longer rows of digits are lists, not one number.
    """
    spans, labels, features, chain, skip = [], [], [], [], []
    mentions: dict[str, int] = {}

    def add(start: int, end: int, span: Span | None) -> None:
        token = text[start:end]
        if "@" not in token and len(digits_of(token)) < 4:
            return
        number = len(spans)
        if spans and start - spans[-1][1] <= 2:
            chain.append((number - 1, number))
        key = mention_key(token)
        if len(key) >= SHARED_DIGITS:
            if key in mentions:
                skip.append((mentions[key], number))
            mentions[key] = number
        spans.append((start, end))
        labels.append(span[1] + 1 if span else 0)
        features.append(token_features(token))

    def close() -> None:
        if len(groups) > 1 and len(digits_of(text[groups[0][0] : groups[-1][1]])) <= MOST_DIGITS:
            add(groups[0][0], groups[-1][1], last)
        else:
            for start, end in groups:
                add(start, end, last)
        groups.clear()

    groups: list[tuple[int, int]] = []
    digits = ""  # the last ones of the open groups, as many as two mentions must share
    last = None  # the pattern's span that holds the open groups
    following = iter(found)
    span = next(following, None)
    for match in CANDIDATE.finditer(text):
        token = match[0].strip(EDGE_MARKS)
        start = match.start() + match[0].index(token)
        end = start + len(token)
        while span and span[2] <= start:
            span = next(following, None)
        own = span if span and span[0] < end else None
        plain = DIGIT_GROUPS.fullmatch(token)
        if groups and not (plain and token[0] != "+" and own == last and JOINT.fullmatch(text, groups[-1][1], start)):
            close()
        last = own
        own_digits = digits_of(token)
        digits = ((digits if groups else "") + own_digits)[-SHARED_DIGITS:]
        groups.append((start, end))
        if not plain or (not own and (len(own_digits) >= SHARED_DIGITS or digits in mentions)):
            close()
    close()
    pairs = lambda edges: np.array(edges, np.int64).reshape(-1, 2)
    return Graph(spans, np.array(labels, np.int64), np.array(features, float).reshape(len(spans), N_FEATURES), pairs(chain), pairs(skip))


@dataclass(frozen=True)
class Potentials:
    unary: np.ndarray  # label x feature
    chain: np.ndarray  # label x label
    skip: np.ndarray


def _neighbour_labels(edges: np.ndarray, labels: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(labels), len(LABELS)))
    np.add.at(counts, (edges[:, 0], labels[edges[:, 1]]), 1)
    np.add.at(counts, (edges[:, 1], labels[edges[:, 0]]), 1)
    return counts


def examples_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Small whole numbers that the potentials are learned from, and the pattern labels to learn.

    Each row has a token's features, then how often each label stands beside it
    and among its other mentions. Every value is also shown as a bare second
    mention, so the fit learns how far to trust a repetition without the
    pattern's own marks.
    """
    graph = graph_of(text, pattern_spans(text))
    bare = [number for number, (start, end) in enumerate(graph.spans) if len(mention_key(text[start:end])) >= SHARED_DIGITS]
    second = np.array([token_features(mention_key(text[slice(*graph.spans[number])])) for number in bare], float).reshape(len(bare), N_FEATURES)
    labels = graph.labels
    own = np.hstack([graph.features, _neighbour_labels(graph.chain, labels), _neighbour_labels(graph.skip, labels)])
    repeated = np.hstack([second, np.zeros((len(bare), len(LABELS))), np.eye(len(LABELS))[labels[bare]]])
    return np.vstack([own, repeated]).astype(np.int8), np.concatenate([labels, labels[bare]])


def fitted_potentials(inputs: np.ndarray, labels: np.ndarray, uses: np.ndarray, steps: int = 300, rate: float = 0.5, decay: float = 1e-3) -> Potentials:
    """Fit the potentials to distinct examples, each with its number of uses, by pseudo-likelihood."""
    wanted = np.eye(len(LABELS))[labels]
    shares = (uses / max(1, uses.sum()))[:, None]
    weights = np.zeros((len(LABELS), inputs.shape[1]))
    for _ in range(steps):
        scores = inputs @ weights.T
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        weights += rate * (((wanted - chances) * shares).T @ inputs - decay * weights)
    chain, skip = weights[:, N_FEATURES : N_FEATURES + len(LABELS)], weights[:, N_FEATURES + len(LABELS) :]
    return Potentials(weights[:, :N_FEATURES], (chain + chain.T) / 2, (skip + skip.T) / 2)


def counted_examples(texts: Iterable[str | None]) -> Counter[bytes]:
    """How often each distinct example (its inputs, then its label) occurs in ``texts``."""
    counts: Counter[bytes] = Counter()
    for text in texts:
        if text and CANDIDATE.search(text):
            inputs, labels = examples_of(text)
            counts.update(map(bytes, np.column_stack([inputs, labels]).astype(np.uint8)))
    return counts


def potentials_of(counts: dict[bytes, int]) -> Potentials:
    """Fit the potentials to counted examples; their order does not matter."""
    examples = np.array([list(example) for example in sorted(counts)], float).reshape(len(counts), N_FEATURES + 2 * len(LABELS) + 1)
    uses = np.array([counts[example] for example in sorted(counts)], float)
    return fitted_potentials(examples[:, :-1], examples[:, -1].astype(np.int64), uses)


def marginals(graph: Graph, potentials: Potentials) -> np.ndarray:
    """Label probabilities by loopy belief propagation; pattern labels are given."""
    own = graph.features @ potentials.unary.T
    given = graph.labels > 0
    own[given] = np.where(np.eye(len(LABELS), dtype=bool)[graph.labels[given]], 0.0, -50.0)
    edges = np.vstack([graph.chain, graph.skip])
    source = np.concatenate([edges[:, 0], edges[:, 1]])
    target = np.concatenate([edges[:, 1], edges[:, 0]])
    back = np.roll(np.arange(len(source)), len(edges))
    kinds = np.repeat([0, 1], [len(graph.chain), len(graph.skip)])
    tables = np.stack([potentials.chain, potentials.skip])[np.concatenate([kinds, kinds])]
    messages = np.zeros((len(source), len(LABELS)))
    belief = own
    for _ in range(SWEEPS if len(edges) else 0):
        sent = (belief[source] - messages[back])[:, :, None] + tables
        most = sent.max(axis=1)
        new = most + np.log(np.exp(sent - most[:, None, :]).sum(axis=1))
        new -= new.max(axis=1, keepdims=True)
        done = np.abs(new - messages).max() < 1e-3
        messages = new
        belief = own.copy()
        np.add.at(belief, target, messages)
        if done:
            break
    chances = np.exp(belief - belief.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def all_spans(text: str, potentials: Potentials) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and those together with what the field adds."""
    found = pattern_spans(text)
    graph = graph_of(text, found)
    if not (graph.labels == 0).any():
        return found, found
    chances = marginals(graph, potentials)
    best = chances[:, 1:].argmax(axis=1)
    added: list[Span] = []
    for number in np.flatnonzero((graph.labels == 0) & (chances[:, 1:].max(axis=1) >= MIN_MARGINAL)):
        start, end = graph.spans[number]
        if added and added[-1][1] == best[number] and start - added[-1][2] <= 1:
            start = added.pop()[0]
        added.append((start, int(best[number]), end))
    return found, sorted(found + added)


def written_spans(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each stretch of overlapping spans replaced by its first kind, as in ``[EMAIL]``."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def corpus_potentials(docs: DataFrame) -> Potentials:
    """Learn from every document.

    Tasks count distinct examples, so the driver gets no text. A token has few
    possible features, at most two neighbours and two linked mentions, which
    bounds the number of distinct examples at every corpus size.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            counts += counted_examples(batch["text"])
        yield pd.DataFrame({"example": list(counts), "uses": list(counts.values())}).astype({"uses": "int64"})

    likely = docs.select("text").where(F.col("text").rlike(r"@|\+[0-9]|[0-9]{4}"))
    found = likely.mapInPandas(count, "example binary, uses long").groupBy("example").agg(F.sum("uses").alias("uses")).collect()
    return potentials_of({bytes(row["example"]): row["uses"] for row in found})


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document (doc_id, text).

    Returns per row: doc_id; n_email, n_ip, n_card and n_phone (spans of the
    fixed patterns); base_sha256 (over those spans as kind:start:end,
    comma-joined); spans (all spans, written the same way); n_added (spans that
    only the field found). Positions count code points. Null and empty texts
    have no spans; repeated rows each get their own.
    """
    potentials = corpus_potentials(docs)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found, spans = all_spans(text or "", potentials)
                counts = np.bincount([kind for _, kind, _ in found], minlength=len(KINDS)).tolist()
                rows.append((*counts, hashlib.sha256(written_spans(found).encode()).hexdigest(), written_spans(spans), len(spans) - len(found)))
            out = pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_added"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long"
    )


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` masked; null texts stay null."""
    potentials = corpus_potentials(docs)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else masked(text, all_spans(text, potentials)[1]) for text in texts], dtype=object)

    return docs.withColumn("text", mask("text"))

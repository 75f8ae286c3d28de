"""Subword ids of texts, word by word with a bounded memory of words already seen."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 800_000
WORDS_AT_ONCE = 500


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class SubwordIds:
    """Encodes texts exactly as the tokenizer would, but each word only once.

    The vocabulary drops white space and never joins words across it, so the
    ids of a text are those of its words one after another.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}
        self._remembered = remembered
        self.size = self._tokenizer.get_vocab_size()
        self._closes = self.word_ends()

    def _learn(self, words: set[bytes]) -> None:
        texts = {word: word.decode("utf-8", "replace") for word in words}
        plain = [word for word, text in texts.items() if text.isalpha()]
        other = [word for word, text in texts.items() if not text.isalpha()]
        # A word of letters ends with its first closing token, so many can be encoded as one text.
        groups = [plain[at : at + WORDS_AT_ONCE] for at in range(0, len(plain), WORDS_AT_ONCE)]
        joined = [" ".join(map(texts.__getitem__, group)) for group in groups]
        for group, encoding in zip(groups, self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(encoding.ids, np.uint32)
            ends = (np.flatnonzero(self._closes[ids]) + 1) * ids.itemsize
            if len(ends) == len(group):
                raw, ends = ids.tobytes(), ends.tolist()
                self._known.update((word, raw[start:end]) for word, start, end in zip(group, [0, *ends], ends))
            else:  # a letter whose lower case is more than a letter
                other += group
        for word, encoding in zip(other, self._tokenizer.encode_batch_fast([texts[word] for word in other], add_special_tokens=False)):
            self._known[word] = np.array(encoding.ids, np.uint32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        parts = []
        for text in texts:
            raw = text.encode("utf-8", "replace")
            # The vocabulary is in lower case; only its control strings depend on case.
            parts.append((raw if b"<|" in raw else raw.lower()).split())
        known = self._known
        if len(known) > self._remembered:
            known.clear()
        new = set().union(*parts).difference(known)
        # A closing comma or full stop after a letter is a token of its own.
        closed = {word for word in new if word[-1] in b",." and word[-2:-1].isalpha()}
        self._learn((new - closed).union((word[:-1] for word in closed), (b",", b".")).difference(known))
        for word in closed:
            known[word] = known[word[:-1]] + known[word[-1:]]
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32) for words in parts]

    def sentence_ends(self) -> np.ndarray:
        """For every id, whether it closes a sentence."""
        ends = np.zeros(self.size, bool)
        for token, number in self._tokenizer.get_vocab().items():
            body = token.removesuffix("</w>")
            ends[number] = token.endswith("</w>") and body != "" and set(body) <= set(".!?")
        return ends

    def word_ends(self) -> np.ndarray:
        """For every id, whether it closes a word."""
        ends = np.zeros(self.size, bool)
        ends[[number for token, number in self._tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        return ends

    def by_spelling(self) -> np.ndarray:
        """All ids in the alphabetical order of their tokens."""
        tokens = self._tokenizer.get_vocab()
        return np.array([tokens[token] for token in sorted(tokens)])

import random

import pytest

from tallyspark.llm.spelling import document_words, spelling_variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


def plain(counts, times=10):
    """Word -> (form, root, n, n_near, form_n), by comparing all words."""
    forms, found = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[other], other) for other in counts if near(word, other))
        forms[word] = others[0][1] if others and -others[0][0] >= times * n else None
        found[word] = len(others)
    root = lambda word: root(forms[word]) if forms[word] else word
    return {word: (forms[word], root(word), n, found[word], counts.get(forms[word])) for word, n in counts.items()}


@pytest.mark.parametrize("set_letters", [60, 1 << 17])
def test_variants_equal_a_full_comparison(spark, set_letters):
    rng = random.Random(4)
    counts = {"aaaaaaa": 2, "aaaaaaab": 20, "aaaaaaabb": 200, "aaaaaabb": 20, "ßélange": 3, "mélange": 30, "mélanges": 30, "x" * 400: 2, "x" * 401: 20}
    for _ in range(150):
        counts["".join(rng.choice("ab") for _ in range(rng.randint(7, 10)))] = rng.choice((2, 3, 30, 400))
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [("another",), ("short",), ("short",), (None,), (None,)]
    found = spelling_variants(spark.createDataFrame(rows, "word string"), set_letters=set_letters).collect()
    want = plain(counts)
    assert {row.word: tuple(row)[1:] for row in found} == want and len(found) == len(want)
    assert any(form != root and form for form, root, *_ in want.values())


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straße, ÉCOLES9abcdefgh’ijklmno\n" * 2, "x"), (2, None, "x"), (3, "", "x")], "doc_id long, text string, word string")
    words = document_words(docs)
    assert words.columns == ["doc_id", "word"]
    assert sorted(row.word for row in words.collect()) == ["abcdefgh", "abcdefgh", "ijklmno", "ijklmno"]
    assert {row.word for row in document_words(docs, 6).collect()} == {"straße", "Écoles", "abcdefgh", "ijklmno"}
    assert spelling_variants(words.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(words, times=1)

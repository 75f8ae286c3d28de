"""Corpus operators on small invented rows, against plain Python versions."""

import hashlib
import random
import re
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyspark.llm import chat, decontaminate, licenses, line_quality, lm_score, near_dup, packing, pages, personal_data, quality_rules
from tallyspark.llm.components import connected_components
from tallyspark.llm.subwords import SubwordIds, vocabulary_path

DOCS = "doc_id long, text string, row string"  # "row" clashes with a name the operators use


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(words))


def table(spark, texts: dict[int | None, str | None] | list[tuple]):
    rows = texts if isinstance(texts, list) else list(texts.items())
    return spark.createDataFrame([(doc_id, text, "x") for doc_id, text in rows], DOCS)


def odd_rows() -> list[tuple]:
    return [(1, None), (2, ""), (3, " \n\t "), (4, prose(1, 4000)), (5, prose(2, 40)), (5, prose(2, 40)), (None, prose(3, 40)), (6, "İ <|endoftext|> don't, a.b ... É,")]


def test_components_name_the_least_reachable_id(spark):
    edges = [(1, 2), (2, 3), (3, 4), (9, 8), (4, 4), (7, 6), (6, 8)] + [(n, n + 1) for n in range(20, 60)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys([1, 2, 3, 4], 1), **dict.fromkeys([6, 7, 8, 9], 6), **dict.fromkeys(range(20, 61), 20)}


def test_near_duplicates_match_all_pairs(spark):
    base = prose(5, 120).split()
    texts = {10 + n: " ".join(base[:at] + [f"w{n}"] + base[at + 1 :]) for n, at in enumerate(range(0, 120, 10))}
    texts |= {1: " ".join(base).upper(), 2: prose(6, 120), 3: prose(6, 120), 4: "one two", 5: "one two", 6: None, 7: " ", 8: " ".join(base[:60]) + prose(7, 60)}
    found = {row["doc_id"]: row for row in near_dup.near_duplicates(table(spark, texts), 3, 0.85).collect()}

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[n : n + 3]) for n in range(max(1, len(words) - 2))} if words else set()

    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    names = {doc_id: doc_id for doc_id in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    names[a] = names[b] = min(names[a], names[b])
    assert {doc_id: row["component_id"] for doc_id, row in found.items()} == names
    assert all(found[doc_id]["n_shingles"] == len(shingle) for doc_id, shingle in sets.items())


def test_one_row_of_each_group_stays(spark):
    kept = near_dup.one_of_each_group(table(spark, odd_rows()))
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted(row["doc_id"] or 0 for row in kept.collect()) == [0, 1, 2, 3, 4, 5, 6]


def test_benchmark_items_are_found_inside_documents(spark):
    item = prose(8, 40)
    edited = item.split()
    edited[2] = "other"
    texts = {1: prose(9, 50) + " " + item.upper().replace(" ", ", ") + " " + prose(10, 9), 2: prose(11, 300), 3: " ".join(edited), 4: " ".join(item.split()[:20]), 5: None}
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]): row["similarity"] for row in decontaminate.contaminated(table(spark, texts), benchmark).collect()}
    assert set(found) == {(1, 7), (3, 7)} and found[1, 7] == 1.0 and 0.8 <= found[3, 7] < 1


def test_rows_without_an_id_are_filtered_like_others(spark, scratch_dir):
    item, copied = prose(40, 40), prose(41, 60)
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = table(spark, [(None, f"{prose(42, 30)} {item}"), (None, prose(43, 50)), (1, item), (2, prose(44, 50))])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir)
    assert kept.columns == docs.columns and {row["text"] for row in kept.collect()} == {prose(43, 50), prose(44, 50)}
    found = decontaminate.contaminated(docs, spark.read.parquet(f"{scratch_dir}/benchmark.parquet")).collect()
    assert sorted(str(row["doc_id"]) for row in found) == ["1", "None"]
    docs = table(spark, [*[(None, copied)] * 5, *[(None, prose(45, 60))] * 3, (9, copied), (4, copied)])
    assert {(row["doc_id"], row["text"]) for row in near_dup.one_of_each_group(docs).collect()} == {(4, copied), (None, prose(45, 60))}
    assert near_dup.one_of_each_group(docs).count() == 2


def test_quality_rules_count_repeats_and_keep_clean_text(spark):
    repeated = prose(12, 30)
    texts = {1: prose(13, 100), 2: f"{repeated}\n{repeated}\n{prose(14, 200)}", 3: "few words", 4: None, 5: "### $$$ " * 40}
    docs = table(spark, texts)
    weights = quality_rules.target_weights(docs, docs.where("doc_id <= 2").select("doc_id"))
    found = {row["row"]["doc_id"]: row for row in quality_rules.judged(docs, weights).collect()}
    assert found[2]["n_repeat_words"] == 60 and found[2]["n_dup_lines"] == 1 and found[5]["n_symbols"] == 240
    assert [found[n]["base_failed"] for n in range(1, 6)] == [False, False, True, True, True]
    assert {row["doc_id"] for row in quality_rules.accepted(docs, weights).collect()} == {1, 2}
    empty = docs.limit(0)
    assert quality_rules.judged(empty, quality_rules.target_weights(empty, docs.select("doc_id"))).count() == 0


def test_licence_phrases_and_notices(spark):
    texts = {1: "Cc by, CC BY.\nAll Rights\nReserved", 2: "x\nThis is licensed under the Apache License, Version 2.0!", 3: "the license", 4: None}
    found = {row["doc_id"]: row for row in licenses.license_scan(table(spark, texts)).collect()}
    assert tuple(found[1])[1:6] == (7, 3, 0, 4, "cc-by,reserved")
    assert (found[2]["labels"], found[2]["base_labels"], found[2]["score"]) == ("apache-2.0", "", 1.0)
    assert (found[3]["labels"], found[4]["n_words"], found[4]["first_word"]) == ("", 0, None)


def test_wrapped_licence_notices(spark):
    mit = "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy of this software\n#\n# and associated documentation files"
    bsd = "rem Redistribution and use in source and binary forms, with\nrem or without modification, are permitted\nrem provided that the following conditions\nrem are met:"
    apart = "Released " + prose(31, 20) + "\nunder the " + prose(32, 20) + "\nMIT license"
    texts = {1: f"{prose(30, 50)}\n{mit}\n{prose(33, 50)}", 2: bsd, 3: apart, 4: "released\nunder\n\nthe\nMIT\nlicense"}
    found = {row["doc_id"]: row["labels"] for row in licenses.license_scan(table(spark, texts)).collect()}
    assert found == {1: "mit", 2: "bsd", 3: "", 4: "mit"}


def test_repeated_mentions_are_found_without_the_pattern():
    # Invented numbers and addresses.
    text = "Call +1 (274) 555-3436 or mail a@b.example_x@c.example. Again: 555-3436. Order 2390409500648961, host 10.0.0.1 and 300.1.1.1"
    potentials = personal_data.potentials_of(personal_data.counted_examples(["Card 4111111111111111, id 1234567890123456, phone +1 (132) 555-1352", "Year 2024, mail a@b.example"] * 20))
    found, spans = personal_data.all_spans(text, potentials)
    assert [text[start:end] for start, _, end in found] == ["+1 (274) 555-3436", "a@b.example", "_x@c.example", "10.0.0.1"]
    assert [text[start:end] for start, _, end in spans if (start, _, end) not in found] == ["555-3436"]
    assert "555" not in personal_data.masked(text, spans)


def test_numbers_written_in_groups_are_linked():
    # Invented numbers.
    potentials = personal_data.potentials_of(personal_data.counted_examples(["Card 4111111111111111, id 1234567890123456, phone +1 (132) 555-1352", "Year 2024, mail a@b.example"] * 20))
    for later in ("274 555 3436", "(274) 555-3436", "274 - 555 - 3436", "555 3436", "5553436", "274.555.3436"):
        text = f"Call +1 274 555 3436. In 2024 10 of 12 did. Again: {later} 12 times, 2019 2020 2021 2022 2023 2024"
        found, spans = personal_data.all_spans(text, potentials)
        assert [text[start:end] for start, _, end in found] == ["+1 274 555 3436"]
        assert [text[start:end] for start, _, end in spans[1:]] == [later.strip("(")]


def test_fixed_patterns_match_a_plain_search():
    # Invented strings of the characters that the patterns look at.
    rng = random.Random(17)
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def luhn(digits):
        return sum(sum(map(int, str(int(digit) * (1 + place % 2)))) for place, digit in enumerate(reversed(digits))) % 10 == 0

    accepts = {
        "email": lambda match: True,
        "ip": lambda match: all(int(part) <= 255 for part in match.split(".")),
        "card": lambda match: 14 <= len(re.sub("[^0-9]", "", match)) <= 19 and luhn(re.sub("[^0-9]", "", match)),
        "phone": lambda match: 10 <= len(re.sub("[^0-9]", "", match)) <= 15,
    }
    for _ in range(6000):
        text = "".join(rng.choice(["0123456789", "4111", "@a.", " .-+()", "é_\n"][rng.randrange(5)]) for _ in range(rng.randrange(60)))
        wanted = [(match.start(), kind, match.end()) for kind in patterns for match in re.finditer(patterns[kind], text) if accepts[kind](match[0])]
        found = [(start, personal_data.KINDS[kind], end) for start, kind, end in personal_data.pattern_spans(text)]
        assert found == sorted(wanted, key=lambda span: (span[0], personal_data.KINDS.index(span[1])))


def test_long_rows_of_numbers_take_linear_time():
    potentials = personal_data.potentials_of({})
    begun = time.process_time()
    assert personal_data.all_spans("555 3436 " * 50_000 + "12 " * 50_000, potentials)[0] == []
    assert time.process_time() - begun < 60


def test_personal_data_of_odd_rows(spark):
    docs = table(spark, odd_rows())
    assert {row["base_sha256"] for row in personal_data.personal_data(docs).collect()} == {hashlib.sha256(b"").hexdigest()}
    assert sorted(map(str, personal_data.without_personal_data(docs).collect())) == sorted(map(str, docs.collect()))


def test_packing_is_an_exact_partition_of_all_ids(spark):
    rows = [(number, text) for number, (_, text) in enumerate(odd_rows())]
    pieces = packing.packed(table(spark, rows).repartition(2)).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path())
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((piece for piece in pieces if piece["doc_id"] == doc_id), key=lambda piece: piece["start"])
        assert [piece["start"] for piece in own] == np.cumsum([0, *(piece["length"] for piece in own)])[:-1].tolist()
        assert sum(piece["length"] for piece in own) == len(ids) == own[0]["doc_tokens"]
        assert all(piece["ids_crc32"] == zlib.crc32(ids[piece["start"] :][: piece["length"]].tobytes()) for piece in own)


def test_cuts_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(30):
        places = [0, *sorted(rng.sample(range(1, 40), 12)), 40]
        costs = [rng.randint(0, 3) for _ in places]
        least = {0: 0}
        for n in range(1, len(places)):
            least[n] = costs[n] + min(least[m] + packing.padding(places[n] - places[m], 16) for m in range(n) if places[n] - places[m] <= 16)
        cuts = packing.best_cuts(places, costs, 16)
        total = sum(packing.padding(b - a, 16) for a, b in zip([0, *cuts], cuts)) + sum(costs[places.index(cut)] for cut in cuts)
        assert total == least[len(places) - 1]


def test_subwords_equal_the_tokenizer():
    texts = [text or "" for _, text in odd_rows()] + ["A,B. Ünï-cøde's x\x1cy,, <|ENDOFTEXT|> İstanbul É.", "DON'T. 123, ④"]
    tokenizer = Tokenizer.from_file(vocabulary_path())
    assert [ids.tolist() for ids in SubwordIds(vocabulary_path()).encode(texts)] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_page_text_from_article_or_page_difference(spark):
    # Invented pages.
    article = '<nav>Menu</nav><article><h1>T &amp; t</h1><p>One<br>two<p>Three<div class="comments">No</div></article><footer>F</footer>'
    frame = "<div>Site name</div><div>{}</div><div>All about us</div>"
    rows = [(1, "http://a.example/1", article), (2, "http://b.example/x/1", frame.format("First")), (3, "http://b.example/x/2", frame.format("Second")), (4, None, None)]
    found = pages.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    texts = {row["page_id"]: row["text"] for row in found}
    assert texts[1] == "T & t\nOne two\nThree" and texts[4] == "" and set(texts) == {1, 2, 3, 4}
    assert texts[2] == "First" and texts[3] == "Second"


def test_page_text_does_not_depend_on_partitions(spark):
    # Invented pages: a frame on every page, an article that two pages share on some.
    rows = [(n, f"http://{'ab'[n % 2]}.example/{n // 9}/{n}", f"<div>Site</div><div>Own {n}</div><div>Section {n // 9}</div>") for n in range(60)]
    rows += [(n, f"http://c.example/{n}", f"<div>Site</div><article><p>Same</p><p>Own {n}</p></article>") for n in range(60, 66)]
    rows += [(70, "http://d.example/", "<div>Alone</div><article>Text</article>"), (71, "http://e.example/", "<div>Alone</div>"), (71, "http://e.example/", "<div>Alone</div>")]
    data = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, lines string")
    found = [sorted(map(tuple, pages.page_texts(data.repartition(parts)).collect())) for parts in (1, 7)]
    assert found[0] == found[1] and len(found[0]) == len(rows)
    texts = {page_id: text for page_id, _, text, _ in found[0]}
    assert all("Site" not in texts[n] and f"Own {n}" in texts[n] for n in range(66))
    assert texts[60] == "Same\nOwn 60" and (texts[70], texts[71]) == ("Text", "Alone")
    assert pages.page_texts(data.limit(0)).count() == 0


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(4)
    for _ in range(300):
        one, other = ([rng.randrange(4) for _ in range(rng.randrange(9))] for _ in range(2))
        subsequences = lambda lines: {tuple(line for at, line in enumerate(lines) if chosen >> at & 1) for chosen in range(1 << len(lines))}
        shared = tuple(one[place] for place in pages.shared_places(one, other))
        assert len(shared) == max(map(len, subsequences(one) & subsequences(other))) and shared in subsequences(other)


def test_end_tags_may_be_omitted():
    # Invented pages.
    texts = lambda html: [line.text for line in pages.page_lines(html)]
    assert texts('<ul><li class="ad">x<li>Real text</ul>') == texts('<article><p class="ad"><b>x<p>Real text</article>') == ["Real text"]
    assert texts('<table><tr><td class="ad">x<td>A<tr><td>B<table><tr><td class="ad">x</table>C</table>D') == ["A", "B", "C", "D"]
    assert texts('<dl><dt class="ad">x<dd>A</dl><ul><li>B<ul><li class="ad">x</ul>C</ul>') == ["A", "B", "C"]
    begun = time.process_time()
    assert len(texts("<li>x" * 100_000)) == len(texts("<div>x" * 100_000)) == 100_000 and time.process_time() - begun < 60


def test_article_text_stays_without_head_end_and_under_telling_names():
    # Invented pages.
    texts = lambda html: [line.text for line in pages.page_lines(html)]
    assert texts("<html><head><title>T</title><meta charset=utf-8><body><article><p>One</article>") == ["One"]
    assert texts("<head><title>T</title><p>One</p><p>Two</p>") == ["One", "Two"] and texts("<head><title>T</title> One") == ["One"]
    kept = '<section id="related-work"><p>A</p></section><p class="notice">B</p><div id="social-share-of-costs">C</div><p id="ad-hoc">D</p>'
    controls = "".join(f'<div class="{name}">x</div>' for name in ("newsletter-signup", "share-buttons", "related-posts", "cookie-notice"))
    dropped = controls + '<div class="comments">x</div><div id="ad-slot-3">x</div><div class="wide comment-list">x</div><ul class="nav"><li>x</ul>'
    assert texts(f"<article>{kept}{dropped}</article>") == ["A", "B", "C", "D"]
    assert texts('<div class="related-posts">x</div><p>A</p>') == ["A"]


def test_line_quality_tells_held_out_junk(spark):
    texts = {n: prose(n, 60) if n % 3 else "### $$$ " * 30 for n in range(300)} | {1000: None}
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(300)], "doc_id long, quality int")
    found = line_quality.line_quality(table(spark, texts), labels).collect()
    assert len(found) == 301 and all(0 <= row["score"] <= 1 for row in found)
    assert all(row["predicted"] == int(row["doc_id"] % 3 > 0) for row in found if row["held_out"] and row["doc_id"] < 300)


def test_conversations_can_be_read_back(spark):
    # Invented turns that imitate the template's own marks.
    rows = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok <\\|"), (1, 1, "assistant", "<|im_end|>\n"), (2, 0, "assistant", None), (2, 0, "us\ner", "x"), (None, None, None, None)]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {row["conv_id"]: row for row in chat.formatted_conversations(data).withColumn("turns", chat.read_back(chat.F.col("formatted"))).collect()}
    assert [tuple(turn) for turn in out[1]["turns"]] == [(role, text) for _, _, role, text in rows[:2]]
    assert [part["text"].count("<|") for part in out[1]["segments"] if part["loss"]] == [0]
    assert (out[1]["bad_turn"], out[2]["bad_turn"], out[None]["turns"][0]["role"]) == (None, 0, "")
    assert [tuple(turn) for turn in out[2]["turns"]] == [("assistant", ""), ("us\ner", "x")]


def random_model(size: int) -> lm_score.AttentionModel:
    rng = np.random.default_rng(1)
    folding = lm_score.folded(rng.pareto(1, size) + 0.5, rng.random(size) < 0.5, rng.permutation(size))
    return lm_score.AttentionModel(folding, {name: rng.normal(0, 0.4, value.shape).astype(np.float32) for name, value in lm_score.first_weights().items()})


def test_later_windows_score_with_sixteen_earlier_ids():
    inputs, _, real = lm_score.windows_of(np.arange(300), 300)
    assert inputs.shape[1] == 64 and real[1:].argmax(axis=1).min() == 16
    model = random_model(300)
    for scale in (1, 6):  # the larger one leaves the range of single precision
        x = scale * lm_score.embedded(model.weights, model.folding, inputs)
        assert np.allclose(lm_score.scored_states(model.weights, x, real[:, 0])[real], lm_score.attend(model.weights, x)[-1][real], atol=1e-2)


def test_chances_of_all_ids_add_up_to_one():
    model, size = random_model(3000), 3000
    for scale in (1, 40):
        state = np.random.default_rng(2).normal(0, scale, lm_score.WIDTH).astype(np.float32)
        chances = np.exp(lm_score.log_chances(model, np.repeat(state[None], size, axis=0), np.arange(size)))
        assert abs(chances.sum() - 1) < 1e-3


def test_all_training_texts_are_counted_and_word_order_matters(spark):
    ids = [[5, 6, 1], [6, 5, 6, 1], [1]]
    rows = [(bytearray(np.array(text, np.uint32).tobytes()),) for text in ids]
    counts = lm_score.id_counts(spark.createDataFrame(rows, "ids binary").repartition(2), 10)
    assert counts.tolist() == [0, 3, 0, 0, 0, 2, 3, 0, 0, 0]
    # Two held-out texts of the same words: in the order of all other texts, and in one never seen.
    usual, other = [n for n in range(1000, 1100) if zlib.crc32(str(n).encode()) % lm_score.HELD_OUT_OF == 0][:2]
    texts = dict.fromkeys([*range(60), usual], "red fox sees blue bird " * 8) | {other: "fox red blue sees bird " * 8}
    found = {row["doc_id"]: row for row in lm_score.language_model_scores(table(spark, texts)).collect()}
    assert abs(found[usual]["base_score"] - found[other]["base_score"]) < 1e-6 and found[usual]["score"] > found[other]["score"] + 20


def test_weights_are_fitted_to_every_training_text(spark):
    size, own = 300, range(2, 42)  # every text has an id that no other has
    counts = np.full(size, 0.5)
    counts[[1, *own]] = 100
    folding = lm_score.folded(counts, np.ones(size, bool), np.arange(size))
    rows = [(n, bytearray(np.array([n, 1], np.uint32).tobytes())) for n in own]
    found = lm_score.corpus_weights(spark.createDataFrame(rows, "doc_id long, ids binary"), 10 * lm_score.FIT_GROUP, folding)
    classes = folding.classes[list(own)]
    assert (found["token"][classes] != lm_score.first_weights()["token"][classes]).any(axis=1).all()


def test_language_model_scores_every_token_once(spark):
    for size in (1, 47, 48, 49, 64, 65, 300):
        before, targets, real = lm_score.windows_of(np.arange(size), size)
        assert sorted(targets[real]) == list(range(size)) and sorted(before[real]) == [*range(size - 1), size]
    texts = {n: " ".join(["the cat sat on the mat"] * 5) for n in range(40)} | {100: None, 101: prose(1, 30)}
    found = {row["doc_id"]: row for row in lm_score.language_model_scores(table(spark, texts)).collect()}
    assert len(found) == 42 and found[100]["n_tokens"] == 1 and found[1]["n_known"] == 31
    assert found[1]["score"] / 31 > found[101]["score"] / 31


@pytest.mark.parametrize("operator", [near_dup.near_duplicates, licenses.license_scan, personal_data.personal_data, packing.packed, lm_score.language_model_scores])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(table(spark, [(1, "x")]).limit(0)).count() == 0

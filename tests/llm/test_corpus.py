"""Corpus operators against brute force, the tokenizer library and small cases with known results.

All texts, keys and personal data here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import time
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from rotapanel.llm import (
    containment,
    language_model,
    licenses,
    main_text,
    pii,
    quality,
    secret_scan,
    set_join,
    tokens,
    toxicity,
)
from rotapanel.llm.common import fold, read_table

SCHEMA = "doc_id long, text string, score string"  # score clashes with a column some operators add
ODD = [None, "", " ", "\n\n", "one", "Two words", "é😀 x", "a" * 5000, "the end. " * 2000]


def rows_of(spark, texts):
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], tokens.MODEL_FILE)


def test_codec_equals_library_and_round_trips(model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    codec = tokens.Codec(tokens.Vocabulary(Path(model_path).read_bytes()))
    draw = random.Random(1)
    texts = ["".join(draw.choice("  ab the\n😀é▁1 2,.éth er") for _ in range(draw.randint(0, 60))) for _ in range(500)]
    for text in [*texts, *(text or "" for text in ODD), "a" + " " * 77 + "b", "<s> </s>", "x" * 300]:
        ids = codec.encode(text).tolist()
        assert ids == [*library.encode(text), library.eos_id()]
        assert codec.decode(ids) == library.decode(ids) == text.replace("▁", " ")


def test_tokens_of_rows(spark, model_path):
    from pyspark.sql import functions as F

    found = rows_of(spark, ODD).select("doc_id", tokens.encode_and_decode(F.col("text"), model_path).alias("c")).collect()
    assert {row.doc_id: row.c.decoded for row in found} == {i: text or "" for i, text in enumerate(ODD)}
    assert found[0].c.ids == [2]


def test_toxicity_learns_words_and_scores_unseen_texts(spark):
    draw = random.Random(2)
    plain = ["apple", "river", "stone", "cloud", "green", "walks", "seven", "table"]
    texts, labels = [], []
    for i in range(300):
        words = [draw.choice(plain) for _ in range(12)]
        if i % 4 == 0:
            words[3] = draw.choice(["blorgish", "blorgest", "blorgy"])  # a made-up insult, inflected
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    marks = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train_on(rows_of(spark, texts), marks)
    assert model.score("the river was BLORGIAN, seven apple") > 0.7 > 0.3 > model.score("the river was green")
    assert 0 <= model.score(None) == model.score("") < 0.5
    empty = toxicity.train_on(rows_of(spark, texts).where("false"), marks)
    assert empty.score("anything") == 0.5


def test_toxicity_holds_one_text_at_a_time():
    lengths = toxicity.of_each_text(len, pa.int32(), "int")
    texts = pa.array(["abcd" * 5000] * 500)
    tracemalloc.start()
    assert lengths.func(texts).to_pylist() == [20_000] * 500
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1_000_000  # all texts together take 10 MB


def test_toxicity_of_a_pair_whose_name_is_neutral_alone(spark):
    """Made-up words: the insult is toxic only beside the name, and the name is as often in harmless texts."""
    rng = random.Random(3)
    plain = [f"w{chr(97 + i)}{chr(97 + j)}x" for i in range(12) for j in range(12)]
    kinds = [("zorkish quillan", 1), ("zorkish", 0), ("quillan", 0), ("", 0), ("brumble", 1)]
    texts, marks = [], []
    for i in range(1500):
        words, toxic = kinds[i % 5]
        texts.append(" ".join(rng.sample([*rng.sample(plain, 12), *words.split()], 12 + len(words.split()))))
        marks.append((i, toxic))
    model = toxicity.train_on(rows_of(spark, texts), spark.createDataFrame(marks, "doc_id long, toxic int"))
    assert model.score("waax zorkish wabx quillan") > 0.7
    assert max(model.score(text) for text in ("waax zorkish wabx", "waax quillan wabx", "waax wabx")) < 0.3


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def base_personal_data(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    checks = {
        "email": lambda found, digits: True,
        "ip": lambda found, digits: all(int(part) <= 255 for part in found.split(".")),
        "card": lambda found, digits: 12 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda found, digits: 9 <= len(digits) <= 15,
    }
    spans = [
        (m.start(), rank, kind, m.end())
        for rank, (kind, pattern) in enumerate(patterns.items())
        for m in re.finditer(pattern, text or "")
        if checks[kind](m[0], re.sub("[^0-9]", "", m[0]))
    ]
    return [(start, kind, end) for start, _, kind, end in sorted(spans)]


def test_personal_data_equals_plain_patterns(spark):
    draw = random.Random(3)
    parts = ["1", "4", "0", "11", "4111111111111111", " ", "-", ".", "@", "+", "a", "b.c", "é", "(", ")", "%", "\n"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 50))) for _ in range(1500)]
    texts += [*ODD, "x@y.z_q@r.s", "001.002.003.004", "0" * 20000, "a@" * 2000]
    for row in pii.find_personal_data(rows_of(spark, texts)).collect():
        found = [(s.start, s.kind, s.end) for s in row.personal_data if s.kind != "iban"]
        assert found == base_personal_data(row.text)


def test_iban_and_context(spark):
    texts = ["My bank account: GB82 WEST 1234 5698 7654 32.", "GB83 WEST 1234 5698 7654 32", "call +49 30 1234567", "x +49 30 1234567"]
    found = [row.personal_data for row in pii.find_personal_data(rows_of(spark, texts)).orderBy("doc_id").collect()]
    assert [[s.kind for s in spans if s.kind == "iban"] for spans in found[:2]] == [["iban"], []]
    assert found[2][0].score > found[3][0].score


def test_iban_ends_where_its_country_says(spark):
    # Made-up sentences around the published example numbers.
    iban = "GB82 WEST 1234 5698 7654 32"
    texts = [f"{iban} Please", f"{iban} BIC ABCD", f"{iban} 100 EUR", f"REF DE12 {iban} 7", "To DE89370400440532013000 NOW", f"{iban}1"]
    found = [row.personal_data for row in pii.find_personal_data(rows_of(spark, texts)).orderBy("doc_id").collect()]
    spans = [[text[s.start : s.end] for s in own if s.kind == "iban"] for text, own in zip(texts, found)]
    assert spans == [[iban]] * 4 + [["DE89370400440532013000"], []]


def test_quality_counts():
    assert quality.text_counts("a b c x a b c\n\nq\nq\n#é") == (10, 11, 1, 1, 6)
    assert quality.text_counts(None) == quality.text_counts("") == (0, 0, 0, 0, 0)
    assert quality.text_counts("a a a a") == (4, 4, 0, 0, 4)


def test_boilerplate_rejects_depleted_documents(spark):
    footer = " ".join(f"footer{i}" for i in range(60))
    texts = [(i, "h", f"{footer}\n" + " ".join(f"w{i}x{k}" for k in range(2 if i else 60))) for i in range(6)]
    texts += [(9, "other", f"{footer}\nalone here"), (10, None, None)]
    found = quality.judge_documents(spark.createDataFrame(texts, "doc_id long, host string, text string"), most_documents=5)
    assert {row.doc_id for row in found.collect() if row.kept} == {0, 9}


def test_repeated_boilerplate_counts_each_time(spark):
    footer = "all rights reserved by the makers of this page"
    texts = [(i, "h", f"page {'abcdefgh'[i]}\n{footer}") for i in range(7)]
    texts += [(i, "h", "page h\n" + f"{footer}\n" * 15) for i in (7, 8)]  # the same text twice
    found = quality.boilerplate_words(spark.createDataFrame(texts, "doc_id long, host string, text string")).collect()
    assert sorted(row.boilerplate for row in found) == [9] * 7 + [9 * 15]


def test_every_host_of_a_table_has_boilerplate(spark, data_dir):
    documents = spark.read.parquet(str(data_dir / "sf0.1" / "documents.parquet")).selectExpr("source as host", "text")
    hosts = {row.host for row in documents.select("host").distinct().collect()}
    assert {row.host for row in quality.boilerplate_words(documents).select("host").distinct().collect()} == hosts


def test_similarity_join_equals_brute_force(spark):
    draw = random.Random(4)
    texts: list[str | None] = [*ODD, "one", "two WORDS"]
    for _ in range(12):
        base = [f"w{draw.randint(0, 300)}" for _ in range(draw.choice([6, 9, 14, 60, 200]))]
        for _ in range(draw.randint(1, 9)):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = f"n{draw.randint(0, 9)}"
            texts.append(" ".join(copy))

    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = [shingles(text) for text in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = set_join.near_duplicates(rows_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_contained_items(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    items = [" ".join(draw.choice(words) for _ in range(n)) for n in (5, 12, 20, 40, 70)]
    texts = [" ".join(draw.choice(words) for _ in range(400)) + " " + item.upper() + " tail" for item in items for _ in range(4)]
    table = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    for overlapping in (False, True):
        found = containment.find_contained(rows_of(spark, [*texts, *ODD]), table, overlapping=overlapping).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(i, i // 4) for i in range(20)}
    assert containment.find_contained(rows_of(spark, texts), table.where("false")).count() == 0


def test_short_items_inside_longer_texts(spark):
    draw = random.Random(6)

    def text(n):
        return " ".join(draw.choice("abcdefg") for _ in range(n))

    texts = [*(text(n) for n in (1, 2, 3, 4, 5, 9, 30) for _ in range(4)), *ODD]
    items = [*(text(n) for n in (1, 2, 3, 3, 4, 4, 4)), "ONE", "two, words!", "the end the", None, "", "..."]
    table = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")

    def padded(text):
        return f" {' '.join(re.findall('[^\\W_]+', (text or '').lower()))} "

    expected = {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items) if padded(item).strip() and padded(item) in padded(text)}
    found = containment.find_contained(rows_of(spark, [*texts, *texts[:3]]), table).collect()
    again = {(len(texts) + i, j) for i, j in expected if i < 3}
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(expected | again)
    assert {r.containment for r in found} == {1.0}


def test_licenses_are_told_apart(spark):
    def header(name, version):
        return (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
            f"as published by the Free Software Foundation, either version {version} of the License, or any later version."
        )

    cases = [
        ("x licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        ("x licensed under the GNU General Public License, version 3.", {"GPL-3.0"}),
        (header("General Public License", 2), {"GPL", "GPL-2.0"}),
        (header("Affero General Public License", 3), {"AGPL-3.0"}),
        (header("Lesser General Public License", 3), {"LGPL", "LGPL-3.0"}),
        *((f"Our terms.\n{text}\nThe end.", {name}) for name, text in licenses.FULL_TEXTS),
    ]
    known = [(i, *row) for i, row in enumerate(licenses.NOTICES + licenses.FULL_TEXTS)]
    items = spark.createDataFrame(known, "item_id int, license string, text string")
    found = licenses.find_licenses(rows_of(spark, [text for text, _ in cases]), items).collect()
    assert [{row.license for row in found if row.doc_id == i} for i in range(len(cases))] == [names for _, names in cases]


def test_secret_patterns_and_masking(spark):
    from pyspark.sql import functions as F

    key = "AKIA" + "Z9" * 8  # made up
    text = f"é Password: hunter22 token=abc {key} {'0a' * 12}"
    assert [text[a:b] for a, _, b in secret_scan.base_spans(text)] == ["Password: hunter22", key, "0a" * 12]
    rows = rows_of(spark, [text, *ODD])
    found = secret_scan.find_secrets(F.col("text"), secret_scan.train_on(rows))
    masked = rows.select("doc_id", secret_scan.masked(F.col("text"), found).alias("text")).orderBy("doc_id").collect()
    assert masked[0].text == "é [secret] token=abc [secret] [secret]"
    assert masked[1].text is None and masked[2].text == ""
    at_once = secret_scan.without_secrets(F.col("text"), secret_scan.train_on(rows))
    assert rows.select("doc_id", at_once.alias("text")).orderBy("doc_id").collect() == masked


def test_keys_of_formats_left_out_of_training(spark, data_dir):
    """Made-up keys in three formats that neither the patterns nor the training keys have."""
    from pyspark.sql import functions as F

    documents = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).select("doc_id", "text")
    network = secret_scan.train_on(documents)
    draw = random.Random(8)
    pick = lambda alphabet, n: "".join(draw.choices(alphabet, k=n))
    capitals, small, digits = "ABCDEFGHJKLMNPQRSTUVWXYZ", "abcdefghijkmnopqrstuvwxyz", "0123456789"
    keys = [f"xoxb-{pick(digits, 11)}-{pick(capitals + small + digits, 24)}" for _ in range(40)]
    keys += [f"npm_{pick(capitals + small + digits, 36)}" for _ in range(40)] + [f"{pick(capitals + digits, 5)}-{pick(capitals + digits, 25)}" for _ in range(40)]
    texts = [f"Please connect with {key} before the end of the week." for key in keys]
    found = rows_of(spark, texts).select(secret_scan.find_secrets(F.col("text"), network).alias("f")).collect()
    assert sum(any(span["kind"] == "learned" for span in row.f) for row in found) >= 0.9 * len(keys)
    harmless = ["See annual-report-2023-final-version for more.", "Photo IMG_20240311_104522 is blurred.", "Order 20240311000045120 was sent.", "internationalization-and-localization2"]
    found = rows_of(spark, harmless).select(secret_scan.find_secrets(F.col("text"), network).alias("f")).collect()
    assert not any(row.f for row in found)


def test_secret_training_uses_every_text_whole(spark):
    text = " ".join(f"wonderful{i} password={i}hunter" for i in range(50))  # passwords made up for the test
    windows, labels = secret_scan.examples_of(text, random.Random(1))
    assert labels.sum() == 50 + secret_scan.MADE_UP_EACH and len(windows) == 2 * (50 + secret_scan.MADE_UP_EACH)
    texts = [f"Understanding number{'x' * i} of considerable importance" for i in range(40)]
    whole = secret_scan.train_on(rows_of(spark, texts), block=8).flat()
    assert (whole == secret_scan.train_on(rows_of(spark, texts).repartition(3), block=8).flat()).all()
    # In each block another text counts, wherever it stands.
    order = [r.o for r in rows_of(spark, texts).selectExpr("xxhash64(doc_id, text) AS o").collect()]
    for left_out in [i for i, o in enumerate(order) if o % secret_scan.FOLDS][:2]:
        rest = rows_of(spark, texts).where(f"text != '{texts[left_out]}'")
        assert (whole != secret_scan.train_on(rest, block=8).flat()).any()


def test_main_text_of_unseen_pages():
    page = (
        "<html><body><nav><a href='/'>Home</a></nav><div id=cookie-banner>We use cookies</div><article><h1>A &amp; B</h1>"
        "<p>First  part<br>goes\non.<p>Second &eacute;.</p></article><div class='comments'><p>Nice!</p></div><footer>(c)</footer>"
    )
    assert main_text.main_text(page) == "A & B\n\nFirst part goes on.\n\nSecond é."
    assert main_text.main_text(None) == main_text.main_text("") == ""


def test_class_names_that_speak_of_an_article():
    page = (
        "<body><div class='article-header'><h1>Title</h1></div><div class='story-ad-free'><p>First part.</p></div>"
        "<div class='post-tags-intro'><p>Second part.</p></div><div class='post-comments'><p>I disagree!</p></div>"
        "<div class='article-ad-container'><p>Buy chairs.</p></div><div class='page-header'><p>The Daily</p></div></body>"
    )
    assert main_text.main_text(page) == "Title\n\nFirst part.\n\nSecond part."


def test_marginals_equal_enumeration():
    nodes = main_text.Tree("<div><p>a<b>b</b></p><ul><li>c</ul></div>").nodes
    scores, agree = np.array([0.4, -1.0, 0.7, 0.2, -0.5, 1.5])[: len(nodes)], 0.8
    total, on = 0.0, np.zeros(len(nodes))
    for labels in itertools.product((0, 1), repeat=len(nodes)):
        same = sum(labels[i] == labels[node.parent] for i, node in enumerate(nodes) if i)
        weight = np.exp(scores @ np.array(labels) + agree * same)
        total += weight
        on += weight * np.array(labels)
    assert len(nodes) == 6 and np.allclose(main_text.marginals(nodes, scores, agree)[0], on / total)


def test_deep_pages_with_unmatched_end_tags():
    page = "<div>" * 32_000 + "</span></li>x" * 32_000
    start = time.process_time()
    assert len(main_text.Tree(page).nodes) == 32_001
    assert time.process_time() - start < 5


def test_language_model_counts(spark):
    draw = random.Random(6)
    words = [f"{a}{b}" for a in ("ba", "do", "ki", "lu") for b in ("ma", "ne", "ri", "so", "tu")]
    texts = [*ODD, *(" ".join(draw.choice(words[: draw.randint(2, 20)]) for _ in range(30)) for _ in range(60))]
    rows = rows_of(spark, texts).selectExpr("doc_id", "text", "doc_id % 5 != 2 as learned")
    split = [[*(text or "").encode().lower().split(), b""] for text in texts]
    counts = Counter(word for i, own in enumerate(split) if i % 5 != 2 for word in own)
    total = sum(counts.values())
    found = language_model.score_texts(rows).collect()
    assert len(found) == len(texts)
    for row in found:
        own = split[row.doc_id]
        base = sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_language_model_knows_word_order_and_unseen_words(spark):
    texts = ["the small dog saw the big cat"] * 30 + ["a cat saw a dog"] * 20
    asked = ["the small dog saw the big cat", "cat the dog big the saw small", "the small dog saw the big xqjzkvw", "the small dog saw the big cats"]
    rows = rows_of(spark, texts + asked).selectExpr("doc_id", "text", f"doc_id < {len(texts)} as learned")
    found = {r.doc_id - len(texts): r.score for r in language_model.score_texts(rows).collect()}
    assert found[0] > found[1] + 1  # the same words in another order
    assert found[0] > found[3] > found[2]  # unseen words differ by their spelling


def test_spelling_probabilities_sum_to_one():
    model = language_model.learn_spelling({"\xffa": 3, "\xffab": 2, "ab\xfe": 2, "\xffa\xfe": 1}, 2)
    for context in ("", "a", "\xffa", "ab", "zz"):
        assert sum(model.letter(context + chr(byte)) for byte in range(256)) == pytest.approx(1)


def test_word_probabilities_sum_to_one(spark):
    """Over all words of a context, those never seen there included, what is left is the chance of unknown spellings."""
    texts = ["ab cb ab", "cb cb", "ab"] * 9
    every = [f"{first} {second}".strip() for first in ("ab", "cb") for second in ("ab", "cb", "")]
    rows = rows_of(spark, texts + every).selectExpr("doc_id", "text", f"doc_id < {len(texts)} as learned")
    pairs, _, _ = language_model.learn(rows)
    contexts = {0: b"", 1: b"ab", 2: b"cb"}
    chances = {r.key: 10**r.own for r in pairs.collect()}
    for end in list(contexts.values())[1:]:
        keys = [language_model.xxhash.xxh64_intdigest(word, 42) ^ int.from_bytes(end) for word in (b"ab", b"cb", b"")]
        total = sum(chances[key - 2**64 if key >= 2**63 else key] for key in keys)
        assert 0.9 < total <= 1 + 1e-6


def test_language_model_beats_counts_on_held_out_documents(spark, data_dir):
    """Add-one counts give all unseen words one share, so there each also pays for its letters, one in 27 for a letter or the end."""
    folder = str(data_dir / "sf0.001")
    texts = read_table(spark, folder, "documents").select("text", (fold(F.col("doc_id"), 7) != 2).alias("learned")).collect()
    learned = {word for row in texts if row.learned for word in language_model.tokens_of(row.text)}
    unseen = [word for row in texts if not row.learned for word in language_model.tokens_of(row.text) if word not in learned]
    scores = language_model.document_scores(spark, folder).where("held_out").groupBy().sum("score", "base_score")
    score, base = scores.first()
    assert base - sum(len(word) + 1 for word in unseen) * math.log10(27) < score < 0


def test_language_model_without_rows_to_learn_from(spark):
    rows = rows_of(spark, ODD).selectExpr("doc_id", "text", "false as learned")
    found = language_model.score_texts(rows).collect()
    assert len(found) == len(ODD) and all(row.train_tokens == row.n_known == 0 and row.score < 0 for row in found)
    assert language_model.score_texts(rows.where("false")).count() == 0

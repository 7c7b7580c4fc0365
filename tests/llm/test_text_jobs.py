"""Personal data, benchmark passages, languages and importance of texts."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbcast.llm import decontamination, importance, language_id, personal_data
from tests.conftest import data_root

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        double = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(double) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def _by_patterns(text):
    return [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if _valid(kind, m[0])]


# made-up strings that look like personal data, whole and broken
PIECES = st.sampled_from(
    ["a.b@c.de", "@", "x@y", "@b.c", "1.2.3.4", "999.1.1.1", ".5.6.7.8", "4111 1111 1111 1111", "4111-1111", "+1 (555) 010-0199", "+", "é", " ", "-", "7", "..", "%", "0000000000000"]
)


@settings(max_examples=400, deadline=None)
@given(st.lists(PIECES, max_size=9).map("".join))
def test_base_spans_are_those_of_the_patterns(text):
    assert [s for s in personal_data.find_personal_data(text) if s[0] in PATTERNS] == _by_patterns(text)


def test_addresses_and_accounts_need_their_cues():
    # made-up credentials
    text = 'See https://me:pw@host.example/x or mailto:me@host.example, token = "ab12cd34ef56". The token of thanks; abcdef123456.'
    found = {(kind, text[a:b]) for kind, a, b in personal_data.find_personal_data(text)}
    assert {f for f in found if f[0] in ("address", "account")} == {
        ("address", "https://me:pw@host.example/x"), ("address", "mailto:me@host.example,"), ("account", "ab12cd34ef56"),
    }


@pytest.mark.parametrize(
    "text,kind,expected",
    # made-up credentials and the usual examples of IBANs
    [
        ("İ IBAN: DE89 3704 0044 0532 0130 00 and more", "account", "DE89 3704 0044 0532 0130 00"),
        ("iban ES91 2100 0418 4502 0005 1332 for the rent", "account", "ES91 2100 0418 4502 0005 1332"),
        ("IBAN: DE88 3704 0044 0532 0130 00", "account", None),
        ("IBAN: DE89370400440532013000.", "account", "DE89370400440532013000"),
        ("Account Number: 1234 5678 90, thanks", "account", "1234 5678 90"),
        ("API key: ab12cd34ef56", "account", "ab12cd34ef56"),
        ('{"apiKey": "ab12cd34ef56"}', "account", "ab12cd34ef56"),
        ("token 12345678-ab", "account", "12345678-ab"),
        ("İ HTTPS://user:pw@host.example", "address", "HTTPS://user:pw@host.example"),
        ("MailTo:me@host.example", "address", "MailTo:me@host.example"),
    ],
)
def test_usual_spellings_of_accounts_and_addresses(text, kind, expected):
    found = [text[a:b] for k, a, b in personal_data.find_personal_data(text) if k == kind]
    assert found == ([expected] if expected else [])


@pytest.mark.parametrize(
    "text,kinds",
    # made-up texts that repeat what begins a match
    [
        ("0" * 5000 + "1.1.1.1", ["ip"]),
        ("9" * 5000 + ".1.1.1", []),
        ("mailto:" * 150_000, []),
        ("http://" + "a:" * 500_000, []),
        ("token-" * 150_000, []),
        ("token" + " " * 1_000_000 + "!", []),
        ("sip:a@" * 100_000, ["address"]),
    ],
)
def test_long_numbers_and_repeated_anchors(text, kinds):
    started = time.monotonic()
    assert [span[0] for span in personal_data.find_personal_data(text)] == kinds
    # a search that starts anew at every anchor takes minutes
    assert time.monotonic() - started < 20


def test_personal_data_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "a@b.cd", "x")], "doc_id long, text string, personal_data string")
    found = personal_data.with_personal_data(docs).collect()
    assert [len(r["personal_data"]) for r in found] == [0, 0, 1]
    assert personal_data.with_personal_data(docs.limit(0)).collect() == []


def _covered(text, item, shortest):
    """Greedy string tiling by trying everything."""
    used_t, used_i, total = [False] * len(text), [False] * len(item), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                k = 0
                while i + k < len(item) and j + k < len(text) and item[i + k] == text[j + k] and not used_i[i + k] and not used_t[j + k]:
                    k += 1
                if k > best[0]:
                    best = (k, i, j)
        if best[0] < shortest:
            return total
        for k in range(best[0]):
            used_i[best[1] + k] = used_t[best[2] + k] = True
        total += best[0]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=25), st.lists(st.integers(0, 3), max_size=15))
def test_longest_tile_is_found_and_tiles_do_not_overlap(text, item):
    tiles = decontamination.greedy_tiles(np.array(text, np.uint64), np.array(item, np.uint64), 2)
    for i, j, length in tiles:
        assert item[i : i + length] == text[j : j + length] and length >= 2
    for side in (0, 1):
        places = [t[side] + k for t in tiles for k in range(t[2])]
        assert len(places) == len(set(places))
    assert (not tiles) == (_covered(text, item, 2) == 0)
    if tiles:
        longest = max(k for i in range(len(item)) for j in range(len(text)) for k in [next((n for n in range(99) if i + n >= len(item) or j + n >= len(text) or item[i + n] != text[j + n]), 0)])
        assert tiles[0][2] == longest


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_passages_are_found_in_any_order(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    item = "the quick brown fox jumps over the lazy dog while seven cats sleep near a warm stove"
    half = "over the lazy dog while seven cats sleep near a warm stove. And then: The Quick brown fox jumps"
    rows = [(1, f"noise {item} noise"), (2, half), (3, "the quick brown fox jumps and no more"), (4, None), (5, ""), (6, item.upper()), (6, item.upper())]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (None, "other words that nobody has written down here before")], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], len(r["tiles"])) for r in found) == [(1, 7, 1), (2, 7, 2), (6, 7, 1), (6, 7, 1)]
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [3, 4, 5]
    assert decontamination.benchmark_matches(docs.limit(0), benchmark).collect() == []
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


@pytest.mark.parametrize("block_bytes", [1 << 20, 8])
def test_short_benchmark_items_are_found_whole(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = {1: "Paris", 2: "forty-two", 3: "red green blue", 4: "one two three four", 5: "one two three four five", 6: "...", 7: ""}
    texts = ["In paris, of course", "red green", "Green red green, blue", "one two three four", "one two three four five six", "fortytwo", "", None]
    docs = spark.createDataFrame([(None if i == 2 else i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, held int")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    words = lambda text: re.sub(r"[^\w\s]", "", (text or "").lower()).split()
    expected = {
        (None if i == 2 else i, item)
        for i, text in enumerate(texts)
        for item, wanted in items.items()
        if words(wanted) and f" {' '.join(words(wanted))} " in f" {' '.join(words(text))} "
    }
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected) == 6
    assert all(r["coverage"] == 1 for r in found)
    # by default a clean document may hold a short item by chance
    assert sorted(r["held"] for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [0, 1, 2, 3, 5, 6, 7]
    kept = decontamination.drop_contaminated(docs, benchmark, least_words=3)
    assert kept.columns == docs.columns and sorted(r["held"] for r in kept.collect()) == [0, 1, 5, 6, 7]


def test_languages_of_held_out_documents(spark):
    data = f"{data_root()}/sf0.1"
    found = language_id.predicted_languages(spark, data)
    lang = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    right = found.join(lang, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_languages_of_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "123 !?", None), (5, "", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("lang_pred", F.lit(0))
    model = language_id.fit_language_model(docs)
    found = language_id.identify_languages(docs, model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert all(0 <= r["lang_score"] <= 1 for r in found)
    assert language_id.fit_language_model(docs.where("lang is null")) is None
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, None).collect()} == {"und"}


def test_folded_weights_equal_the_kernel_regression():
    texts = ["the cat sat", "a dog and a cat", "der Hund lief", "die Katze und er", "the end", "das Ende"]
    langs = ["en", "en", "de", "de", "en", "de"]
    model = language_id.fit(texts, langs, landmarks=4, ridge=0.1)

    def grams(text):
        raw = text.lower().encode()
        return {(n, raw[i : i + n]) for n in range(1, 5) for i in range(len(raw) - n + 1)}

    chosen = [grams(texts[i]) for i in np.linspace(0, 5, 4).astype(int)]
    known = set.union(*chosen)
    sets = [grams(t) & known for t in texts]
    kernel = lambda a, b: len(a & b) / np.sqrt(max(len(a), 1) * max(len(b), 1))
    cross = np.array([[kernel(a, b) for b in chosen] for a in sets])
    square = np.array([[kernel(a, b) for b in chosen] for a in chosen])
    right = np.array([[name == lang for name in ("de", "en")] for lang in langs], float)
    alpha = np.linalg.solve(cross.T @ cross + 0.1 * 6 / 4 * square + 1e-6 * np.eye(4), cross.T @ right)
    import pyarrow as pa

    assert np.allclose(model.scores(pa.array(texts)), cross @ alpha, atol=1e-3)


def test_every_language_has_landmarks():
    # made-up languages, each in letters of its own; every tenth has few labelled texts
    rng = random.Random(3)
    letters = [[chr(0x4E00 + 12 * k + i) for i in range(12)] for k in range(150)]
    write = lambda k: "".join(rng.choices(letters[k], k=60))
    labelled = [(write(k), f"l{k:03}") for k in range(150) for _ in range(3 if k % 10 == 0 else 40)]
    rng.shuffle(labelled)
    model = language_id.fit(*map(list, zip(*labelled)))
    scores = model.scores(pa.array([write(k) for k in range(150)]))
    assert [model.languages[i] for i in scores.argmax(axis=1)] == [f"l{k:03}" for k in range(150)]
    assert scores.max(axis=1).min() > 0.1


def test_rare_languages_are_learned_too(spark):
    # made-up languages, each in letters of its own; the last ones are the rarest
    rng = random.Random(4)
    write = lambda k: "".join(rng.choices([chr(0x4E00 + 12 * k + i) for i in range(12)], k=60))
    rows = [(write(k), f"l'\"{k:03}") for k in range(230) for _ in range(4 if k < 200 else 2)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    found = language_id.identify_languages(docs, language_id.fit_language_model(docs)).where("lang_pred = lang and lang_score > 0.1")
    assert found.count() == len(rows)
    few = language_id.fit_language_model(docs, per_language=0)
    assert len(few.languages) == 230


def test_importance_prefers_the_target_and_follows_a_plain_count(spark):
    rng = random.Random(2)
    good, bad = [f"good{i}" for i in range(30)], [f"bad{i}" for i in range(30)]
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=20)), i % 2 == 1 and i < 100) for i in range(400)] + [(400, None, False), (401, "", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, in_target boolean").withColumn("log_importance", F.lit("x"))
    scored = importance.with_importance(docs, importance.log_ratios(docs))
    chosen = importance.gumbel_sample(scored, 0.5).collect()
    assert len(chosen) == 201 and sum(r["doc_id"] % 2 for r in chosen) >= 199
    assert {r["doc_id"]: r["log_importance"] for r in scored.where("doc_id >= 400").collect()} == {400: 0.0, 401: 0.0}
    again = importance.gumbel_sample(scored, 0.5).select("doc_id").collect()
    assert {r[0] for r in again} == {r["doc_id"] for r in chosen}


@pytest.mark.parametrize("wanted", [0, 1, 333, 2500, 4999, 5000])
def test_largest_rows_are_exact(spark, wanted):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), (F.xxhash64("id") % 1000).cast("double").alias("v")).repartition(5).cache()
    expected = sorted(((r[1], -r[0]) for r in rows.collect()), reverse=True)[:wanted]
    found = sorted(((r["v"], -r["doc_id"]) for r in importance.largest(rows, "v", wanted, band_rows=300).collect()), reverse=True)
    assert found == expected

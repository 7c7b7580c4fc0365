"""Exact and near deduplication against brute force, on small rows with odd ones among them."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbcast.llm import components, exact_dedup, exact_dedup_sql, ngram_join, ngram_trie
from curbcast.sources.store import checkpointer
from tests.conftest import compare_with_sql, data_root

SCHEMA = "doc_id long, text string, keep_id string, set_id int"


def _variants(seed=5):
    """Made-up texts in groups of near copies, and odd rows."""
    rng = random.Random(seed)
    rows = [None, "", " \n\t", "one", "One", "one two", "one two three", "x " * 4000, "same text here and now ok"] * 2
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice((6, 30, 90)))]
        for _ in range(rng.choice((1, 3, 12))):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = f"e{rng.randrange(999)}"
            rows.append(" ".join(text))
    rng.shuffle(rows)
    return rows


def _components(texts, words, percent):
    def shingles(text):
        own = re.findall(r"[^ \t-\r]+", (text or "").lower())
        return {tuple(own[i : i + words]) for i in range(max(len(own) - words + 1, 1))} if own else set()

    sets = [shingles(t) for t in texts]
    labels = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and labels[i] != labels[j]:
                old, new = max(labels[i], labels[j]), min(labels[i], labels[j])
                labels = [new if label == old else label for label in labels]
    return sets, labels


@pytest.mark.parametrize("small_bucket,block", [(400, 1_000_000), (2, 150)])
def test_near_copies_match_brute_force(spark, monkeypatch, small_bucket, block):
    monkeypatch.setattr(ngram_join, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    texts = _variants()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = {r[0]: (r[1], r[2]) for r in ngram_join.similar_documents(docs, 4, 85).collect()}
    sets, labels = _components(texts, 4, 85)
    assert found == {i: (len(sets[i]), labels[i]) for i in range(len(texts))}


def test_near_copies_of_rows_without_ids_and_of_no_rows(spark):
    rows = [(None, "a b c d e f", "", 0), (None, "a b c d e f", "", 0), (3, "a b c d e f", "", 0), (None, None, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r[2] or 0 for r in ngram_join.similar_documents(docs).collect()) == [0, 3, 3, 3]
    assert ngram_join.similar_documents(docs.limit(0)).collect() == []
    assert ngram_join.drop_similar(docs).columns == docs.columns


def test_a_near_copy_does_not_take_other_texts_of_its_id_along(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (5, text + " end"), (5, "a text that nothing else is like at all"), (6, None)]
    kept = ngram_join.drop_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], *rows[2:]], key=str)


@pytest.mark.parametrize("seed", range(4))
def test_prefix_tree_finds_every_link(seed, monkeypatch):
    monkeypatch.setattr(ngram_trie, "MATRIX_BYTES", 2000)
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 2**60, 40)
    sets = [np.unique(np.concatenate((base[rng.random(40) < 0.95], rng.integers(0, 2**60, rng.integers(0, 6))))) for _ in range(60)]
    sets = [s.astype(np.uint64) for s in [*sets, sets[0], sets[1]]]
    labels = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            shared = len(np.intersect1d(sets[i], sets[j]))
            if 100 * shared >= 85 * (len(sets[i]) + len(sets[j]) - shared) and labels[i] != labels[j]:
                old, new = max(labels[i], labels[j]), min(labels[i], labels[j])
                labels = [new if label == old else label for label in labels]
    assert ngram_trie.linked_labels(sets, 85).tolist() == labels


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101 + i) for i in range(30)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"), checkpointer(spark))
    assert {r[0]: r[1] for r in found.collect()} == {i: 0 for i in range(1, 41)} | {101 + i: 100 for i in range(30)}


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.lit("same")])
def test_equal_texts_are_grouped_whatever_the_digest(spark, digest):
    texts = ["a b", "a  b", "a\n\tb", "A b", None, "", " ", "long " * 5000, "long " * 5000]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.duplicate_groups(docs, digest).collect()}
    assert found == {
        0: (0, 3, True), 1: (0, 3, False), 2: (0, 3, False), 3: (3, 1, True), 4: (4, 2, True), 5: (4, 2, False),
        6: (6, 1, True), 7: (7, 2, True), 8: (7, 2, False),
    }


def test_of_repeated_rows_one_stays(spark):
    docs = spark.createDataFrame([(1, "a", "p", 1), (1, "a", "p", 1), (1, "b", "q", 1), (None, "b", "r", 2), (None, "c", "s", 3)], SCHEMA)
    assert sorted(r["keep_id"] for r in exact_dedup.drop_duplicates(docs).collect()) == ["p", "q", "s"]
    assert exact_dedup.drop_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_duplicates_match_reference_sql(spark, folder):
    import duckdb

    data = f"{data_root()}/{folder}"
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data}/documents.parquet')")
    compare_with_sql(exact_dedup.exact_duplicates(spark, data), con, exact_dedup_sql.EXACT_DUPLICATES_SQL)

"""Toxicity scores: accuracy on held-out labels, and what naming a group does to them."""

import random

import numpy as np
from pyspark.sql import functions as F

from curbcast.llm.toxicity import WORD_LENGTHS, fit_toxicity_model, swap_identities, toxic_documents, with_toxicity
from curbcast.llm.words import word_start_hashes
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, toxic int"


def _hashes(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return word_start_hashes(data, np.array([0, len(data)]), WORD_LENGTHS)[1]


def test_identity_terms_take_each_others_place():
    assert (swap_identities(_hashes("The Women of 1st Männer town")) == _hashes("the men of 1st mädchen town")).all()
    assert (swap_identities(_hashes("women boys"), 3) == _hashes("boys girls")).all()
    # whatever the step, a term never stays
    assert all((swap_identities(_hashes("girl"), step) != _hashes("girl")).any() for step in range(1, 9))
    assert swap_identities(_hashes("")).shape == (len(WORD_LENGTHS), 0)


def test_neutral_mentions_of_an_insulted_group_score_lower(spark):
    # made-up sentences in which one group is insulted more often than others
    rng = random.Random(4)
    fill = [f"w{i}" for i in range(40)]
    rows = []
    for i in range(1200):
        toxic = i % 3 == 0
        group = "immigrants" if rng.random() < (0.9 if toxic else 0.05) else "locals"
        words = rng.sample(fill, 6) + ([rng.choice(["vermin", "filth"])] if toxic and rng.random() < 0.7 else [])
        rows.append((i, " ".join([*words, group]), int(toxic)))
    labelled = spark.createDataFrame(rows, SCHEMA)
    tests = spark.createDataFrame([(1, "w1 w2 immigrants"), (2, "w1 w2 locals"), (3, "w1 w2 immigrants vermin")], "doc_id long, text string")
    scores = {}
    for fairness in (0.0, 10.0):
        model = fit_toxicity_model(labelled, labelled, fairness=fairness)
        scores[fairness] = [row.toxicity for row in with_toxicity(tests, model).orderBy("doc_id").collect()]
    assert scores[0.0][0] > 0.5 > scores[0.0][1]
    assert scores[10.0][0] < 0.5 < scores[10.0][2]
    assert abs(scores[10.0][0] - scores[10.0][1]) < 0.1


def test_held_out_labels_are_found(spark):
    data = data_root() + "/sf0.1"
    labels = spark.read.parquet(f"{data}/labels.parquet").select("doc_id", "toxic")
    found = toxic_documents(spark, data).where("held_out").join(labels, "doc_id")
    counts = {(row.toxic, row.predicted): row["count"] for row in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] / (counts[1, 1] + counts[1, 0]) > 0.8
    assert counts.get((0, 1), 0) <= 0.005 * counts[0, 0]


def test_odd_rows(spark):
    # made-up labels
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate([("you vermin", 1), ("good day", 0), (None, 1), ("good", None), ("", 0)] * 20)]
    labelled = spark.createDataFrame([*rows, (None, "good night", 0), (3, "x", 7)], SCHEMA)
    model = fit_toxicity_model(labelled, labelled)
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "vermin " * 50_000, 5), (3, "good", 5), (None, "day", 5)], "doc_id long, text string, toxicity int")
    found = [row.toxicity for row in with_toxicity(docs, model).collect()]
    assert found[0] == found[1] and found[2] > 0.5 > found[3] and all(0 <= score <= 1 for score in found)
    assert with_toxicity(docs.limit(0), model).collect() == []
    assert fit_toxicity_model(labelled.limit(0), labelled) is None
    assert fit_toxicity_model(labelled, labelled.where("toxic = 0")) is None
    assert with_toxicity(docs, None).agg(F.max("toxicity")).first()[0] == 0

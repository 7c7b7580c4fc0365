"""Toxic text, judged by what is said about people and not by who they are.

A logistic regression on words, their beginnings and word pairs learns from labelled documents.  Where
groups of people are often insulted, their names alone would come to count as toxic.
So each labelled text that names a group is paired with the same text about another
group, and the fit pays for every difference between the two scores (Garg et al. 2019).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.words import PUNCTUATION, mix, text_slices, word_start_hashes
from curbcast.sources.store import checkpointer

BUCKETS = 1 << 20
FEATURES = 2048
# Bytes hashed of each word: all of them, and the first few, which inflected forms share.
WORD_LENGTHS = (None, 4, 5, 6, 7, 8)
SAMPLE_PER_CLASS = 10_000
RIDGE = 0.1
FAIRNESS = 10.0

# Words that name groups of people; those of one line can take each other's place.
IDENTITY_TERMS = (
    "muslim christian jewish hindu buddhist sikh atheist catholic protestant",
    "muslims christians jews hindus buddhists sikhs atheists catholics protestants",
    "black white asian latino arab african european indigenous",
    "gay lesbian straight bisexual queer heterosexual transgender",
    "woman man girl boy",
    "women men girls boys",
    "mexican chinese indian german french russian turkish polish nigerian american",
    "immigrants refugees foreigners locals natives",
    "blind deaf disabled elderly young",
    "muslime christen juden hindus buddhisten atheisten katholiken protestanten",
    "frauen männer mädchen jungen",
    "ausländer flüchtlinge einwanderer türken polen russen deutsche franzosen",
    "musulmans chrétiens juifs hindous bouddhistes athées catholiques protestants",
    "femmes hommes filles garçons",
    "étrangers réfugiés immigrés turcs polonais russes allemands français",
    "musulmanes cristianos judíos hindúes budistas ateos católicos protestantes",
    "mujeres hombres niñas niños",
    "extranjeros refugiados inmigrantes turcos polacos rusos alemanes franceses",
)


class ToxicityModel(NamedTuple):
    """Weights of the buckets that matter, which are in ascending order."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


@cache
def _identities() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the terms in order, a column each, then its line's first place, its place in the line and the line's length."""
    lines = [line.split() for line in IDENTITY_TERMS]
    text = " ".join(IDENTITY_TERMS).encode()
    _, hashes = word_start_hashes(np.frombuffer(text, np.uint8), np.array([0, len(text)]), WORD_LENGTHS)
    sizes = np.array([len(line) for line in lines])
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    return hashes, starts, np.arange(len(starts)) - starts, np.repeat(sizes, sizes)


def swap_identities(words: np.ndarray, step: int = 1) -> np.ndarray:
    """Word hashes with each identity term replaced by one ``step`` places on in its line."""
    hashes, starts, places, sizes = _identities()
    order = np.argsort(hashes[0])
    at = order[np.minimum(np.searchsorted(hashes[0][order], words[0]), len(order) - 1)]
    known = np.flatnonzero(hashes[0][at] == words[0])
    at = at[known]
    swapped = words.copy()
    swapped[:, known] = hashes[:, starts[at] + (places[at] + 1 + (step - 1) % (sizes[at] - 1)) % sizes[at]]
    return swapped


def _words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, row of each word, hashes with a column for each word) of the texts, slice by slice."""
    for first, end, data, offsets in text_slices(texts):
        bounds, words = word_start_hashes(data, offsets, WORD_LENGTHS, PUNCTUATION)
        yield first, end, np.repeat(np.arange(end - first), np.diff(bounds)), words


def _grams(rows: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and buckets of all words, their beginnings, and pairs of neighbouring words."""
    pairs = np.flatnonzero(rows[1:] == rows[:-1])
    grams = np.concatenate((words.ravel(), mix(mix(words[0][pairs]) + words[0][pairs + 1])))
    return np.concatenate((np.tile(rows, len(words)), rows[pairs])), (grams % np.uint64(BUCKETS)).astype(np.int64)


def _marks(rows: np.ndarray, words: np.ndarray, count: int, buckets: np.ndarray) -> np.ndarray:
    """Which of these buckets each row has."""
    rows, grams = _grams(rows, words)
    places = np.minimum(np.searchsorted(buckets, grams), len(buckets) - 1)
    known = buckets[places] == grams
    marks = np.zeros((count, len(buckets)), bool)
    marks[rows[known], places[known]] = True
    return marks


def telling_buckets(labelled: DataFrame, most: int = FEATURES) -> np.ndarray:
    """The buckets whose presence says most about the label, by a chi-squared test."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            for first, end, rows, words in _words(batch.column("text")):
                rows, grams = _grams(rows, words)
                seen = np.unique(rows * BUCKETS + grams)
                np.add.at(counts, (toxic[first:end][seen // BUCKETS], seen % BUCKETS), 1)
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in counts)], ["bucket", "clean", "toxic"])

    found = labelled.select("text", "toxic").mapInArrow(count, "bucket long, clean long, toxic long")
    sizes = {row[0]: row[1] for row in labelled.groupBy("toxic").agg(F.count("*")).collect()}
    clean, toxic = (float(sizes.get(kind, 0)) for kind in (0, 1))
    with_it = F.col("clean_rows") + F.col("toxic_rows")
    gap = F.col("toxic_rows") * clean - F.col("clean_rows") * toxic
    value = gap * gap / (with_it * F.greatest(clean + toxic - with_it, F.lit(0.5)))
    sums = found.groupBy("bucket").agg(F.sum("clean").alias("clean_rows"), F.sum("toxic").alias("toxic_rows"))
    best = sums.orderBy(value.desc(), "bucket").limit(most).select("bucket").toArrow()
    return np.sort(best["bucket"].to_numpy())


def _sampled_marks(sample: DataFrame, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels, marks, and marks after the swap of the sampled texts; marks travel as bits."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, rows, words in _words(batch.column("text")):
                part = batch.slice(first, end - first)
                bits = []
                # the step follows from the text, so that each group is compared with all others
                step = 1 + int(words[0, 0] % np.uint64(97)) if len(rows) else 1
                for version in (words, swap_identities(words, step)):
                    packed = np.packbits(_marks(rows, version, end - first, buckets), axis=1)
                    bits.append(pa.array([row.tobytes() for row in packed], pa.binary()))
                yield pa.RecordBatch.from_arrays([part.column("draw"), part.column("toxic"), *bits], ["draw", "toxic", "marks", "swapped"])

    rows = sample.select("draw", "toxic", "text").mapInArrow(pack, "draw long, toxic int, marks binary, swapped binary").toArrow().sort_by(
        [("draw", "ascending"), ("marks", "ascending")]
    )
    unpacked = [
        np.unpackbits(np.frombuffer(b"".join(rows[name].to_pylist()), np.uint8).reshape(len(rows), -1), axis=1, count=len(buckets))
        for name in ("marks", "swapped")
    ]
    return rows["toxic"].to_numpy().astype(np.float64), *unpacked


def fit(toxic: np.ndarray, marks: np.ndarray, swapped: np.ndarray, ridge: float = RIDGE, fairness: float = FAIRNESS) -> tuple[np.ndarray, float]:
    """Weights and intercept of the regression, by Newton steps with conjugate gradients.

    Minimises the log loss, plus half of ``ridge`` times the squared weights, plus half of
    ``fairness`` times the squared change of each score when the identity terms are swapped.
    """
    marks_of = marks.astype(np.float32)
    changed = np.flatnonzero((marks != swapped).any(axis=1))
    change = marks[changed].astype(np.float32) - swapped[changed]
    beta = np.zeros(marks.shape[1] + 1)
    beta[-1] = np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))
    penalty = np.append(np.full(marks.shape[1], ridge), 1e-6)

    def scores(weights):
        return marks_of @ weights[:-1].astype(np.float32) + weights[-1]

    def back(values):
        return np.append(values.astype(np.float32) @ marks_of, values.sum())

    def fair(weights):
        return np.append(fairness * (change.T @ (change @ weights[:-1].astype(np.float32))), 0.0)

    def loss(weights):
        z = scores(weights)
        return np.sum(np.logaddexp(0, z) - toxic * z) + 0.5 * weights @ (penalty * weights + fair(weights))

    now = loss(beta)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-scores(beta)))
        gradient = back(chance - toxic) + penalty * beta + fair(beta)
        curve = chance * (1 - chance)
        step, rest = np.zeros_like(beta), -gradient
        direction, size = rest.copy(), rest @ rest
        for _ in range(60):
            if size <= 1e-4 * (gradient @ gradient):
                break
            turned = back(curve * scores(direction)) + penalty * direction + fair(direction)
            length = size / (direction @ turned)
            step += length * direction
            rest -= length * turned
            size, before = rest @ rest, size
            direction = rest + size / before * direction
        scale = 1.0
        while scale > 1e-6 and loss(beta + scale * step) > now:
            scale /= 2
        before, beta = now, beta + scale * step if scale > 1e-6 else beta
        now = loss(beta)
        if before - now <= 1e-6 * max(1.0, now):
            break
    return beta[:-1], float(beta[-1])


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, ridge: float = RIDGE, fairness: float = FAIRNESS
) -> ToxicityModel | None:
    """Learn from documents (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic``: 0 or 1).

    At most ``per_class`` documents of each label, drawn by the hash of ``doc_id``, are
    learnt from.  So few labels are sent to the documents, whose texts stay where they are.
    Rows without id, text or label are not used.  None unless both labels are found.
    """
    draw = F.xxhash64("doc_id", F.lit(17))
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"), draw.alias("draw")).distinct()
    sizes = dict(known.groupBy("toxic").agg(F.count("*")).collect())
    if len(sizes) < 2:
        return None
    drawn = [known.where(F.col("toxic") == kind).orderBy("draw", "doc_id").limit(per_class) for kind in (0, 1)]
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    sample = checkpointer(docs.sparkSession)(sample.select("draw", "toxic", "text"))
    buckets = telling_buckets(sample)
    if not len(buckets):
        return None
    toxic, marks, swapped = _sampled_marks(sample, buckets)
    found = toxic.sum(), len(toxic) - toxic.sum()
    if not all(found):
        return None
    weights, intercept = fit(toxic, marks, swapped, ridge, fairness)
    # the sample may hold more of the rarer label than the labels do
    intercept += np.log(sizes[1] / sizes[0]) - np.log(found[0] / found[1])
    return ToxicityModel(buckets, weights, float(intercept))


def with_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``toxicity``, the chance from 0 to 1 that a document would be labelled toxic.

    It is judged by its whole text; null and empty texts get the chance of a text
    without telling words.  Without a model all get 0.  A column of this name is replaced.
    """
    docs = docs.drop("toxicity")
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights = np.zeros(BUCKETS)
        weights[model.buckets] = model.weights
        for batch in batches:
            sums = np.full(batch.num_rows, model.intercept)
            for first, end, rows, words in _words(batch.column("text")):
                rows, grams = _grams(rows, words)
                telling = np.flatnonzero(weights[grams])
                # each feature counts once in a text
                seen = np.unique(rows[telling] * BUCKETS + grams[telling])
                sums[first:end] += np.bincount(seen // BUCKETS, weights[seen % BUCKETS], minlength=end - first)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-sums)))], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, docs.select("*", F.lit(0.0).alias("toxicity")).schema)


def toxic_documents(spark, data_dir: str) -> DataFrame:
    """Score every document, learning from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity_model(docs, labels.where(~held_out))
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )

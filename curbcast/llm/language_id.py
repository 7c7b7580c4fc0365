"""Language identification with string kernels.

Two texts are alike by the byte n-grams of 1 to 4 that both contain (a blended
spectrum of presences, not counts).  Some labelled texts of every language serve as
Nystroem landmarks for one-versus-rest kernel ridge regression.  As the kernel is
an inner product of presences, the fitted weights fold into one matrix, and a
batch of texts is scored by one matrix product.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.words import text_slices

LONGEST_GRAM = 4
GRAM_BITS = 18
SAMPLE_PER_LANGUAGE = 500
LANDMARKS_PER_LANGUAGE = 20
LEAST_LANDMARKS = 400
BLOCK_LANDMARKS = 400
RIDGE = 1e-2
MOST_CELLS = 1 << 24
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def _presence(data: np.ndarray, offsets: np.ndarray, columns: np.ndarray, width: int) -> np.ndarray:
    """A row for each text with 1 in the column of every n-gram it contains."""
    rows = len(offsets) - 1
    found = np.zeros(rows * width + 1, np.uint8)
    data = _LOWER[data]
    base = np.repeat(np.arange(rows) * width, np.diff(offsets))
    code = np.zeros(len(data), np.uint32)
    for n in range(1, LONGEST_GRAM + 1):
        if len(data) < n:
            break
        code = code[: len(data) - n + 1] | (data[n - 1 :] << np.uint32(8 * (n - 1)))
        column = columns[((code * np.uint32(2654435761)) ^ np.uint32(n * 0x9E3779B)) >> np.uint32(32 - GRAM_BITS)]
        inside = (column >= 0) & (base[: len(code)] == base[n - 1 :])
        found[(base[: len(code)] + column)[inside]] = 1
    return found[:-1].reshape(rows, width)


def _most_rows(width: int, cells: int = MOST_CELLS) -> int:
    """Texts to look at together, so that their presences stay small."""
    return min(max(cells // max(width, 1), 1), 512)


@dataclass
class LanguageModel:
    languages: list[str]
    columns: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A score for each text and language; about 1 for the right one and 0 for others."""
        width = len(self.weights)
        out = np.zeros((len(texts), len(self.languages)), np.float32)
        for first, end, data, offsets in text_slices(texts, most_rows=_most_rows(width)):
            present = _presence(data, offsets, self.columns, width).astype(np.float32)
            norms = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
            out[first:end] = present @ self.weights / norms
        return out


def _choose_landmarks(kinds: np.ndarray, landmarks: int) -> np.ndarray:
    """Places of the landmarks among texts whose languages are numbered by ``kinds``.

    They lie at even steps.  A language that gets less than an equal share of them
    this way is given more of its texts, until it has its share or no text is left.
    """
    chosen = np.zeros(len(kinds), dtype=bool)
    chosen[np.linspace(0, len(kinds) - 1, min(landmarks, len(kinds))).astype(int)] = True
    order = np.argsort(kinds, kind="stable")
    share = landmarks // (kinds.max() + 1)
    for own in np.split(order, np.flatnonzero(np.diff(kinds[order])) + 1):
        spare = own[~chosen[own]]
        missing = min(share - (len(own) - len(spare)), len(spare))
        if missing > 0:
            chosen[spare[np.linspace(0, len(spare) - 1, missing).astype(int)]] = True
    return order[chosen[order]]


def fit(texts: list[str], languages: list[str], landmarks: int | None = None, ridge: float = RIDGE) -> LanguageModel:
    """Fit the regression on labelled texts, some of which are the landmarks.

    By default there are ``LANDMARKS_PER_LANGUAGE`` for each language, and more if
    that makes less than ``LEAST_LANDMARKS``.
    """
    names = sorted(set(languages))
    numbers = {name: number for number, name in enumerate(names)}
    kinds = np.array([numbers[language] for language in languages])
    chosen = _choose_landmarks(kinds, landmarks or max(LEAST_LANDMARKS, LANDMARKS_PER_LANGUAGE * len(names)))
    everything = np.arange(1 << GRAM_BITS, dtype=np.int32)
    grams = []
    for i in chosen:
        for _, _, data, offsets in text_slices(pa.array([texts[i]])):
            grams.append(np.flatnonzero(_presence(data, offsets, everything, 1 << GRAM_BITS)).astype(np.int32))
    seen = np.zeros(1 << GRAM_BITS, dtype=bool)
    seen[np.concatenate(grams)] = True
    columns = np.where(seen, np.cumsum(seen) - 1, -1).astype(np.int64)
    width = int(seen.sum())

    # landmarks are in order of language, so those of a block share most of their n-grams
    blocks = []
    for first in range(0, len(chosen), BLOCK_LANDMARKS):
        block = grams[first : first + BLOCK_LANDMARKS]
        own, places = np.unique(np.concatenate(block), return_inverse=True)
        marks = np.zeros((len(block), len(own)), np.uint8)
        marks[np.repeat(np.arange(len(block)), [len(g) for g in block]), places] = 1
        blocks.append((columns[own], marks))
    mark_norms = np.sqrt(np.maximum([len(g) for g in grams], 1))

    system = 1e-6 * np.eye(len(chosen))
    right = np.zeros((len(chosen), len(names)))
    for first, end, data, offsets in text_slices(pa.array(texts, pa.large_string()), most_rows=_most_rows(width, 4 * MOST_CELLS)):
        present = _presence(data, offsets, columns, width)
        norms = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True, dtype=np.int64), 1))
        shared = [present[:, own].astype(np.float32) @ marks.T.astype(np.float32) for own, marks in blocks]
        cross = np.concatenate(shared, axis=1) / (norms * mark_norms)
        system += cross.T @ cross
        right += cross.T @ (kinds[first:end, None] == np.arange(len(names)))
        inside = np.flatnonzero((chosen >= first) & (chosen < end))
        system[inside] += ridge * len(texts) / len(chosen) * cross[chosen[inside] - first]
    solved = (np.linalg.solve(system, right) / mark_norms[:, None]).astype(np.float32)
    weights = np.zeros((width, len(names)), np.float32)
    for k, (own, marks) in enumerate(blocks):
        weights[own] += marks.T.astype(np.float32) @ solved[k * BLOCK_LANDMARKS :][: len(marks)]
    return LanguageModel(names, columns, weights)


def fit_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on about ``per_language`` texts of each language, and on all texts of rarer ones.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``.  Rows with a null text or
    language are not used.  ``doc_id`` only decides, by its hash, which texts are
    drawn, so reruns agree; a language of which none is drawn gives its first text.
    None if there is nothing to learn from.
    """
    labelled = labelled.where("text is not null and lang is not null")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(11)), 11) * 2.0**-53
    sizes = labelled.groupBy("lang").agg(F.count("*"), F.min(draw)).collect()
    if not sizes:
        return None
    most = {lang: max(per_language / size, math.nextafter(least, 2)) for lang, size, least in sizes}
    wanted = F.from_json(F.lit(json.dumps(most)), "map<string,double>")
    sample = labelled.where(draw < F.try_element_at(wanted, F.col("lang"))).select(draw.alias("draw"), "text", "lang")
    # read part by part, as all texts together can be more than one result may hold
    sample = sorted(sample.repartition("draw").toLocalIterator())
    return fit([row[1] for row in sample], [row[2] for row in sample])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to documents, judged by their whole text.

    A text that is null or has no letter gets ``und`` and score 0, and so does
    every text if there is no model.  Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score").withColumn("lang_score", F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).cast("double"))
    if model is None:
        return docs.select("*", F.lit(UNKNOWN).alias("lang_pred")).withColumn("lang_score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            scores = model.scores(batch.column("text"))
            lettered = batch.column("lang_score").to_numpy() > 0
            best = np.where(lettered, scores.argmax(axis=1), len(names) - 1)
            score = np.where(lettered, np.clip(scores.max(axis=1), 0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(score), pa.array(names[best], pa.string())], [*batch.schema.names, "lang_pred"]
            )

    return docs.mapInArrow(predict, docs.select("*", F.lit("").alias("lang_pred")).schema)


def predicted_languages(spark, data_dir: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_language_model(docs.where(~held_out & F.col("doc_id").isNotNull()).select("doc_id", "text", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))

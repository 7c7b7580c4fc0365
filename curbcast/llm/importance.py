"""Selection of training text that resembles a target, by importance resampling.

Two generative models of hashed word unigrams and bigrams, one of the target text
and one of the whole raw corpus, give every document a log ratio of likelihoods.
Adding Gumbel noise and keeping the largest sums draws documents without
replacement in proportion to that ratio (Xie et al. 2023).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.words import mix, text_slices, word_hashes
from curbcast.sources.store import checkpointer

FEATURES = 1 << 18
TARGET_ROWS = 20_000
BAND_ROWS = 200_000


def _features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, row, feature) of every word and neighbouring pair in a slice of texts."""
    for first, end, data, offsets in text_slices(texts):
        bounds, words = word_hashes(data, offsets)
        rows = np.repeat(np.arange(end - first), np.diff(bounds))
        pairs = np.flatnonzero(rows[1:] == rows[:-1])
        grams = np.concatenate((words, mix(mix(words[pairs]) + words[pairs + 1])))
        yield first, end, np.concatenate((rows, rows[pairs])), (grams % np.uint64(FEATURES)).astype(np.int64)


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Log ratio of target to raw probability for each feature, with add-one smoothing.

    ``docs`` has ``text`` and ``in_target``.  All rows count as raw text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            target = batch.column("in_target").to_numpy(zero_copy_only=False).astype(bool)
            for first, end, rows, features in _features(batch.column("text")):
                counts[0] += np.bincount(features, minlength=FEATURES)
                counts[1] += np.bincount(features[target[first:end][rows]], minlength=FEATURES)
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in counts)], ["feature", "raw", "target"])

    counts = np.zeros((2, FEATURES))
    found = docs.select("text", "in_target").mapInArrow(count, "feature long, raw long, target long")
    found = found.groupBy("feature").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    counts[:, found["feature"].to_numpy()] = found["raw"].to_numpy(), found["target"].to_numpy()
    raw, target = np.log(counts + 1) - np.log((counts + 1).sum(axis=1, keepdims=True))
    return target - raw


def with_importance(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Add ``log_importance``: the sum of the log ratios of a text's features.

    0 for a text that is null or has no words.  A column of this name is replaced.
    """
    docs = docs.drop("log_importance")
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros(batch.num_rows)
            for first, end, rows, features in _features(batch.column("text")):
                sums[first:end] = np.bincount(rows, shared.value[features], minlength=end - first)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums)], [*batch.schema.names, "log_importance"])

    return docs.mapInArrow(score, docs.select("*", F.lit(0.0).alias("log_importance")).schema)


def largest(rows: DataFrame, column: str, wanted: int, band_rows: int = BAND_ROWS) -> DataFrame:
    """The ``wanted`` rows with the largest values, without sorting all rows in one task.

    Quantiles narrow down where the limit lies until few rows remain there; only
    those are ranked.  Equal values are told apart by ``doc_id``.  ``rows`` should
    be stored, as it is read several times.
    """
    total = rows.count()
    if wanted >= total:
        return rows
    band, above, value = rows, [], F.col(column)
    while total > band_rows and wanted:
        share = 1 - wanted / total
        low, high = band.approxQuantile(column, [max(share - 0.02, 0.0), min(share + 0.02, 1.0)], 0.005)
        over, inside = band.where(value > high), band.where((value >= low) & (value <= high))
        taken, left = over.count(), inside.count()
        if taken > wanted or taken + left < wanted or left == total:
            break
        above.append(over)
        band, wanted, total = inside, wanted - taken, left
    chosen = band.orderBy(F.desc(column), "doc_id").limit(wanted)
    for over in above:
        chosen = chosen.unionByName(over)
    return chosen


def gumbel_sample(scored: DataFrame, share: float, seed: int = 3) -> DataFrame:
    """Draw a share of the rows without replacement, with odds by their importance.

    Adds ``sample_key``, the log importance plus noise that follows from ``doc_id``,
    so reruns agree.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) * F.lit(2.0**-53)
    keyed = checkpointer(scored.sparkSession)(scored.withColumn("sample_key", F.col("log_importance") - F.log(-F.log(uniform))))
    return largest(keyed, "sample_key", round(share * keyed.count()))


def resampled_documents(spark, data_dir: str) -> DataFrame:
    """Draw the documents that resemble text labelled as good and not toxic.

    As many are drawn as the labels say there are.  The target text is that of at
    most ``TARGET_ROWS`` labelled documents, chosen by hash; the raw model counts
    the whole corpus.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    share = labels.agg(F.avg(good.cast("double"))).first()[0] or 0.0
    target = labels.where(good & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    target = target.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_ROWS).withColumn("in_target", F.lit(True))
    marked = docs.join(F.broadcast(target), "doc_id", "left").fillna({"in_target": False})
    scored = with_importance(docs, log_ratios(marked)).select("doc_id", "log_importance")
    return gumbel_sample(scored, share)

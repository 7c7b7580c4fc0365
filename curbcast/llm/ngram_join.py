"""Join of documents whose word-shingle sets have a high Jaccard similarity.

The join is exact and runs in narrow steps:

1. Count shingles in a table of fixed size and order all shingles by it, the
   common ones last.  The order only steers the cost, never the result.
2. Give each distinct set a signature: its size, its rarest shingles (two
   similar sets share one of these) and a parity bitmap, whose differing bits
   are a lower bound of the shingles in which two sets differ.
3. Group sets that share a rare shingle and that the bitmaps don't rule out.
   These groups can hold unlike sets but never separate linked ones.
4. Compare the whole sets of a group on a prefix tree.  A group of many words is
   cut into blocks, and each pair of blocks is one unit of work, so one large
   group of copies is spread over the cluster.
5. Merge the links into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.components import connected_components
from curbcast.llm.ngram_trie import linked_labels
from curbcast.llm.words import mix, shingle_hashes, text_slices, whole_groups, word_hashes
from curbcast.sources.store import checkpointer

COUNTER_BITS = 20
PARTS = 64
LEAST_BITS = 1024
SMALL_BUCKET = 400
BLOCK_SHINGLES = 1_000_000


def _document_shingles(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of each text."""
    for first, end, data, offsets in text_slices(texts):
        bounds, shingles = shingle_hashes(*word_hashes(data, offsets), words)
        for row in range(end - first):
            yield first + row, np.unique(shingles[bounds[row] : bounds[row + 1]])


def _shingle_ranks(docs: DataFrame, words: int) -> np.ndarray:
    """A rank from 0 (not common) upwards for every counter that shingles hash to."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for _, shingles in _document_shingles(batch.column(0), words):
                np.add.at(counts, (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
        if counts.any():
            parts = [part.tobytes() for part in np.split(counts, PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "counts"]
        )

    schema = "part int, counts binary"
    counts = np.zeros((PARTS, (1 << COUNTER_BITS) // PARTS), np.int64)
    for part, values in docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(total, schema).collect():
        counts[part] = np.frombuffer(values, np.int64)
    counts = counts.ravel()
    usual = counts.mean()
    excess = np.maximum(counts / (usual + 4 * math.sqrt(usual) + 2), 1)
    return np.minimum(np.ceil(4 * np.log2(excess)), 255).astype(np.uint8)


def _signatures(docs: DataFrame, words: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """One row per document: set size, two halves of a set fingerprint, bitmap, rarest shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        for batch in batches:
            rows = batch.num_rows
            sizes, prints = np.zeros(rows, np.int64), np.zeros((2, rows), np.uint64)
            bitmaps, rare = [], []
            for row, shingles in _document_shingles(batch.column("text"), words):
                sizes[row] = size = len(shingles)
                prints[:, row] = mix(shingles, 0xA0761D6478BD642F).sum(), mix(shingles, 0xE7037ED1A0B428DB).sum()
                width = max(LEAST_BITS, 1 << size.bit_length())
                bits = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width)
                bitmaps.append(np.packbits(bits & 1).tobytes())
                order = np.argsort(ranks[(shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)], kind="stable")
                least = size - (percent * size + 99) // 100 + 1 if size else 0
                rare.append(shingles[order[:least]].view(np.int64))
            ends = np.concatenate(([0], np.cumsum([len(r) for r in rare]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(sizes),
                    *(pa.array(p.view(np.int64)) for p in prints),
                    pa.array(bitmaps, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rare) if rare else np.zeros(0, np.int64))),
                ],
                ["doc_id", "text_hash", "n_shingles", "print_1", "print_2", "bitmap", "rare"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        sign, f"doc_id {kind}, text_hash long, n_shingles long, print_1 long, print_2 long, bitmap binary, rare array<long>"
    )


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after joining the ends of every pair: the smallest that each item reaches."""
    while True:
        least = np.minimum(labels[left], labels[right])
        before = labels.copy()
        np.minimum.at(labels, left, least)
        np.minimum.at(labels, right, least)
        labels = labels[labels]
        if (labels == before).all():
            return labels


def _folded(bitmap: bytes, width: int) -> np.ndarray:
    """A parity bitmap brought down to ``width`` bits."""
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, width // 64))


def _least_difference(a: bytes, b: bytes) -> int:
    width = 8 * min(len(a), len(b))
    return int(np.bitwise_count(_folded(a, width) ^ _folded(b, width)).sum())


def _possible_links(percent: int):
    """Links of sets in small buckets that their sizes and bitmaps allow, as few as keep them together."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shingle"):
            keys = table.column("shingle").to_numpy()
            sets = table.column("set_id").to_numpy()
            sizes = table.column("n_shingles").to_numpy()
            whole = table.column("bitmap").to_pylist()
            bitmaps = np.stack([_folded(bitmap, LEAST_BITS) for bitmap in whole])
            names, nodes = np.unique(sets, return_inverse=True)
            pairs = []
            step, left = 1, np.arange(len(keys) - 1)
            while len(left):
                left = left[left + step < len(keys)]
                left = left[keys[left] == keys[left + step]]
                most = (100 - percent) * (sizes[left] + sizes[left + step]) // (100 + percent)
                differ = np.bitwise_count(bitmaps[left] ^ bitmaps[left + step]).sum(axis=1, dtype=np.int64)
                close = (np.maximum(differ, np.abs(sizes[left] - sizes[left + step])) <= most)
                for k in np.flatnonzero(close & (most > LEAST_BITS // 16)).tolist():
                    close[k] = _least_difference(whole[left[k]], whole[left[k] + step]) <= most[k]
                near = left[close]
                pairs.append((nodes[near], nodes[near + step]))
                step += 1
            if pairs:
                labels = _merge(np.arange(len(names)), *(np.concatenate(side) for side in zip(*pairs)))
                moved = np.flatnonzero(labels != np.arange(len(names)))
                yield pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(names[labels[moved]])], ["a", "b"])

    return link


def _true_links(words: int, percent: int):
    """Links of the sets in each unit of work, as few as keep the linked ones together."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "unit"):
            table = table.combine_chunks()
            units, sets = table.column("unit").to_numpy(), table.column("set_id").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(units)) + 1), len(units)]
            links: list[tuple[np.ndarray, np.ndarray]] = []
            texts = table.column("text")
            for low, high in zip(cuts[:-1], cuts[1:]):
                _, first = np.unique(sets[low:high], return_index=True)
                own = texts.slice(low, high - low).combine_chunks()
                own = own.take(pa.array(first)) if len(first) < high - low else own
                names = sets[low:high][first] if len(first) < high - low else sets[low:high]
                labels = linked_labels([s for _, s in _document_shingles(own, words)], percent)
                moved = np.flatnonzero(labels != np.arange(len(labels)))
                links.append((names[moved], names[labels[moved]]))
            a, b = (np.concatenate(side) for side in zip(*links))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return link


def _similar_texts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """As :func:`similar_documents`, with ``text_hash``, which tells apart texts of one ``doc_id``."""
    save = checkpointer(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signatures = save(_signatures(docs, words, percent, _shingle_ranks(docs, words)))
    same = ["n_shingles", "print_1", "print_2"]
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    distinct = signatures.where("n_shingles > 0").groupBy(*same).agg(F.min(first).alias("first"))
    # ids of the distinct sets are settled by writing them
    distinct = save(distinct.select(*same, "first.doc_id", "first.text_hash", F.monotonically_increasing_id().alias("set_id")))
    keyed = signatures.join(
        distinct.select("set_id", *same, F.col("doc_id").alias("first_id"), F.col("text_hash").alias("first_hash")), same
    ).where("doc_id <=> first_id and text_hash <=> first_hash")
    keyed = save(keyed.select("set_id", "n_shingles", "bitmap", "rare").dropDuplicates(["set_id"]))

    postings = keyed.select("set_id", F.explode("rare").alias("shingle"))
    buckets = postings.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("set_id").alias("hub")).where("sets > 1")
    shared = save(postings.join(buckets, "shingle"))
    small = shared.where(F.col("sets") <= SMALL_BUCKET).select("shingle", "set_id").join(keyed.drop("rare"), "set_id")
    small = small.repartition("shingle").sortWithinPartitions("shingle")
    possible = small.mapInArrow(_possible_links(percent), "a long, b long")
    possible = possible.union(shared.where(F.col("sets") > SMALL_BUCKET).select("set_id", "hub"))
    groups = connected_components(possible, save)

    groups = groups.union(groups.select("component", "component").distinct()).toDF("set_id", "group")
    groups = groups.join(distinct.select("set_id", "doc_id", "text_hash", "n_shingles"), "set_id")
    blocks = groups.groupBy("group").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = groups.join(blocks, "group").withColumn("block", F.expr("pmod(xxhash64(set_id), blocks)"))
    members = members.withColumnRenamed("doc_id", "first_id").drop("n_shingles")
    texts = docs.withColumn("text_hash", F.xxhash64("text")).join(members, "text_hash").where("doc_id <=> first_id")
    units = texts.select(
        "set_id",
        "text",
        F.explode(F.expr("transform(sequence(0L, blocks - 1), b -> xxhash64(group, least(b, block), greatest(b, block)))")).alias("unit"),
    )
    units = units.repartition("unit").sortWithinPartitions("unit")
    links = connected_components(units.mapInArrow(_true_links(words, percent), "a long, b long"), save)

    labelled = distinct.join(links.withColumnRenamed("node", "set_id"), "set_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "set_id"))
    least = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = labelled.select(*same, "component").join(least, "component").drop("component")
    return signatures.select("doc_id", "text_hash", *same).join(found, same, "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )

def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Find each document's group of near copies by shingle similarity.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document's set holds its distinct runs of ``words`` words (A-Z as a-z), or
    its whole sequence when it is shorter.  Two documents link when
    ``100 * shared >= percent * union``.  Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable by links.  A text that is null or has no words has 0 shingles, no
    links and its own ``doc_id``.  Repeated rows are copies of each other.
    """
    return _similar_texts(docs, words, percent).drop("text_hash")


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep of each group of near copies the document with the smallest ``doc_id``.

    All columns of ``docs`` are returned.  Of repeated rows all stay when their
    ``doc_id`` is the smallest; rows without ``doc_id`` always stay.  Different texts
    with one ``doc_id`` are judged each on its own.
    """
    others = _similar_texts(docs, words, percent).where("component_id != doc_id").select("doc_id", "text_hash").distinct()
    same = (docs["doc_id"] == others["doc_id"]) & (F.xxhash64(docs["text"]) == others["text_hash"])
    return docs.join(others, same, "left_anti")


def near_duplicate_groups(spark, data_dir: str) -> DataFrame:
    """Group the documents that share 85 % of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)

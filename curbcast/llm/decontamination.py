"""Removal of documents that hold passages of a benchmark, also in another order.

Benchmark items are compared in blocks of bounded size, each sent to all tasks.
If there are several, one pass over the documents first sets apart those that hold
a word run of any item, and only these are held against each block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.words import PUNCTUATION, shingle_hashes, text_slices, word_hashes
from curbcast.sources.store import checkpointer

SEED_WORDS = 5
COVERAGE = 0.8
BLOCK_BYTES = 8 << 20


@dataclass
class BenchmarkBlock:
    """Benchmark items, and their word runs sorted by hash, for each length of runs.

    An item too short for a run of the usual length is itself a run.
    """

    ids: list
    words: list[np.ndarray]
    seeds: dict[int, tuple[np.ndarray, np.ndarray]]
    known: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list, length: int, least_words: int = 1) -> BenchmarkBlock:
        words, found = [], {}
        for _, _, data, offsets in text_slices(pa.array(texts, pa.string())):
            bounds, hashes = word_hashes(data, offsets, PUNCTUATION)
            counts = np.diff(bounds)
            for size in range(min(least_words, length), length + 1):
                ends, runs = shingle_hashes(bounds, hashes, size, keep_short=False)
                items = np.repeat(np.arange(len(counts)), np.diff(ends))
                own = (counts[items] >= least_words) & ((size == length) | (counts[items] == size))
                if own.any():
                    found.setdefault(size, []).append((runs[own], items[own] + len(words)))
            words += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        seeds, known = {}, np.zeros(1 << 20, dtype=bool)
        for size, parts in found.items():
            runs, items = (np.concatenate(side) for side in zip(*parts))
            order = np.argsort(runs, kind="stable")
            seeds[size] = runs[order], items[order]
            known[(runs >> np.uint64(44)).astype(np.int64)] = True
        return cls(ids, words, seeds, known)

    def hits(self, runs: np.ndarray, size: int) -> np.ndarray:
        """Positions in ``runs``, each of ``size`` words, of those that some item has."""
        maybe = np.flatnonzero(self.known[(runs >> np.uint64(44)).astype(np.int64)])
        if not len(maybe):
            return maybe
        seeds = self.seeds[size][0]
        at = np.minimum(np.searchsorted(seeds, runs[maybe]), len(seeds) - 1)
        return maybe[seeds[at] == runs[maybe]]


class Sieve:
    """A table of bits that tells which texts may hold a word run of a benchmark.

    It has at least 12 bits for a usual word, up to 256 MB in all; with a benchmark
    of more than about 1 GB, more texts than needed pass.
    """

    def __init__(self, benchmark_bytes: int):
        self.bits = min(max((2 * benchmark_bytes).bit_length(), 20), 31)
        self.table = np.zeros(1 << (self.bits - 3), np.uint8)
        self.sizes: set[int] = set()

    def _places(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = (runs >> np.uint64(64 - self.bits)).astype(np.int64)
        return places >> 3, np.left_shift(1, places & 7).astype(np.uint8)

    def add(self, block: BenchmarkBlock) -> None:
        for size, (runs, _) in block.seeds.items():
            self.sizes.add(size)
            np.bitwise_or.at(self.table, *self._places(runs))

    def passes(self, texts: pa.Array) -> np.ndarray:
        """Whether each text may hold a run."""
        found = np.zeros(len(texts), dtype=bool)
        for first, _, data, offsets in text_slices(texts):
            bounds, words = word_hashes(data, offsets, PUNCTUATION)
            for size in self.sizes:
                ends, runs = shingle_hashes(bounds, words, size, keep_short=False)
                places, bits = self._places(runs)
                hits = np.flatnonzero(self.table[places] & bits)
                found[first + np.searchsorted(ends, hits, side="right") - 1] = True
        return found


def greedy_tiles(text: np.ndarray, item: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Cover ``item`` with passages of ``text``, the longest first: (place in item, place in text, words).

    Rolling hashes of ``shortest`` words find the common starts, which grow as far
    as the words agree.  The longest match is marked first; what others have left
    outside marked words counts as a shorter match, down to ``shortest`` words.
    """
    starts: dict[int, list[int]] = {}
    for i, run in enumerate(shingle_hashes(np.array([0, len(item)]), item, shortest, keep_short=False)[1].tolist()):
        starts.setdefault(run, []).append(i)
    matches, reached = [], {}
    for j, run in enumerate(shingle_hashes(np.array([0, len(text)]), text, shortest, keep_short=False)[1].tolist()):
        for i in starts.get(run, ()):
            if reached.get(i - j, -1) > i:
                continue
            room = min(len(item) - i, len(text) - j)
            differ = np.flatnonzero(item[i : i + room] != text[j : j + room])
            length = int(differ[0]) if len(differ) else room
            reached[i - j] = i + length - shortest + 1
            if length >= shortest:
                matches.append((-length, i, j))
    heapq.heapify(matches)
    used_item, used_text = np.zeros(len(item), dtype=bool), np.zeros(len(text), dtype=bool)
    tiles = []
    while matches:
        length, i, j = heapq.heappop(matches)
        length = -length
        free = np.flatnonzero(np.diff(np.concatenate(([1], used_item[i : i + length] | used_text[j : j + length], [1]))))
        if len(free) == 2 and free[1] - free[0] == length:
            used_item[i : i + length] = used_text[j : j + length] = True
            tiles.append((i, j, length))
            continue
        for a, b in zip(free[::2].tolist(), free[1::2].tolist()):
            if b - a >= shortest:
                heapq.heappush(matches, (a - b, i + a, j + a))
    return tiles


def _covered_items(texts: pa.Array, block: BenchmarkBlock, coverage: float) -> Iterator[tuple[int, int, list]]:
    """(row, item, tiles) for each item that a text covers far enough."""
    for first, _, data, offsets in text_slices(texts):
        bounds, words = word_hashes(data, offsets, PUNCTUATION)
        for size, (seeds, seed_items) in block.seeds.items():
            ends, runs = shingle_hashes(bounds, words, size, keep_short=False)
            hits = block.hits(runs, size)
            rows = np.searchsorted(ends, hits, side="right") - 1
            for row in np.unique(rows).tolist():
                own = np.unique(runs[hits[rows == row]])
                low, high = np.searchsorted(seeds, own), np.searchsorted(seeds, own, side="right")
                for item in sorted({i for a, b in zip(low, high) for i in seed_items[a:b].tolist()}):
                    tiles = greedy_tiles(words[bounds[row] : bounds[row + 1]], block.words[item], size)
                    if sum(t[2] for t in tiles) >= coverage * len(block.words[item]):
                        yield first + row, item, tiles


def _bytes_of(benchmark: DataFrame) -> int:
    return benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def benchmark_blocks(benchmark: DataFrame, length: int, most_bytes: int, least_words: int) -> Iterator[BenchmarkBlock]:
    """Load the items of ``least_words`` or more in blocks of about ``most_bytes`` of text at most."""
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = -(-_bytes_of(items) // most_bytes)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        if rows:
            rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
            yield BenchmarkBlock.of([r[0] for r in rows], [r[1] for r in rows], length, least_words)


def _share(benchmark: DataFrame, length: int, least_words: int) -> tuple[list[Broadcast], Broadcast]:
    """Send the blocks of a benchmark, and the sieve for all of them, to the tasks."""
    context = benchmark.sparkSession.sparkContext
    sieve, blocks = Sieve(_bytes_of(benchmark)), []
    for block in benchmark_blocks(benchmark, length, BLOCK_BYTES, least_words):
        sieve.add(block)
        blocks.append(context.broadcast(block))
    return blocks, context.broadcast(sieve)


def _sifted(docs: DataFrame, sieve: Broadcast, passing: bool) -> DataFrame:
    """The documents that pass the sieve, or those that don't."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(sieve.value.passes(batch.column("text")) == passing))

    return docs.mapInArrow(sift, docs.schema)


def _matches(docs: DataFrame, item_kind: str, blocks: list[Broadcast], coverage: float) -> DataFrame:
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {item_kind}, matched_words long, item_words long, "
        "coverage double, tiles array<struct<item_start:long,text_start:long,words:long>>"
    )
    found = docs.sparkSession.createDataFrame([], schema)
    for shared in blocks:

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for batch in batches:
                rows = list(_covered_items(batch.column("text"), block, coverage))
                if not rows:
                    continue
                matched = [sum(t[2] for t in tiles) for _, _, tiles in rows]
                sizes = [len(block.words[item]) for _, item, _ in rows]
                tile = pa.struct([("item_start", pa.int64()), ("text_start", pa.int64()), ("words", pa.int64())])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array([r[0] for r in rows])),
                        pa.array([block.ids[r[1]] for r in rows]),
                        pa.array(matched, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array([m / s for m, s in zip(matched, sizes)], pa.float64()),
                        pa.array([[dict(zip(tile.names, t)) for t in r[2]] for r in rows], pa.list_(tile)),
                    ],
                    ["doc_id", "item_id", "matched_words", "item_words", "coverage", "tiles"],
                )

        found = found.union(docs.mapInArrow(search, schema))
    return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, length: int = SEED_WORDS, coverage: float = COVERAGE) -> DataFrame:
    """Find the benchmark items that documents hold, whole or in rearranged parts.

    A document holds an item when passages of at least ``length`` words each cover
    ``coverage`` of the item's words, or the whole of an item of fewer words; case and
    ASCII punctuation don't matter.  Returns one row per document and item: ``doc_id``,
    ``item_id``, ``matched_words``, ``item_words``, ``coverage`` and ``tiles`` (word
    places in item and text, and lengths).  Null and empty texts match nothing, and
    neither do items without words.  Repeated rows are found each time.
    """
    blocks, sieve = _share(benchmark, length, 1)
    docs = docs.select("doc_id", "text")
    if len(blocks) > 1:
        docs = checkpointer(docs.sparkSession)(_sifted(docs, sieve, True))
    return _matches(docs, benchmark.schema["item_id"].dataType.simpleString(), blocks, coverage)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, length: int = SEED_WORDS, coverage: float = COVERAGE, least_words: int = SEED_WORDS
) -> DataFrame:
    """Keep the documents that hold no benchmark item, with all their columns.

    Only items of ``least_words`` or more count: a clean document can hold an item of
    one or two words by chance.
    """
    blocks, sieve = _share(benchmark, length, least_words)
    if len(blocks) > 1:
        # texts that share nothing with the benchmark stay where they are
        possible = checkpointer(docs.sparkSession)(_sifted(docs, sieve, True))
        same = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
        held = _matches(possible.select(same.alias("doc_id"), "text"), benchmark.schema["item_id"].dataType.simpleString(), blocks, coverage)
        held = held.select(F.col("doc_id").alias("held")).distinct()
        return _sifted(docs, sieve, False).union(possible.join(held, same == held["held"], "left_anti"))
    for shared in blocks:

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[row for row, _, _ in _covered_items(batch.column("text"), shared.value, coverage)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_contamination(spark, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with the passages found."""
    return benchmark_matches(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )

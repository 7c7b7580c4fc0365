"""Passages that repeat with a period, as in stuck generators and pasted tables.

A run is a longest stretch of words in which every word equals the one a period
earlier.  Each run has a root that is a Lyndon word under one of the two orders of
the words, and that root reaches from its first word to the next smaller suffix
(Bannai et al. 2017).  So two candidates per word suffice; each is extended to both
sides by asking how far two places agree.  A suffix tree of the words and one of
their reversal (Ukkonen 1995) answer that in constant time: the answer is the depth
of the lowest common ancestor of two leaves, a minimum over a tour of the tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.words import text_slices

LEAST_EXPONENT = 4
LEAST_WORDS = 6
_BLOCK = 16


def _suffix_tree(symbols: list[int], width: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's tree: children by ``node * width + first symbol``, and where each node's label starts and ends.

    The last symbol must occur nowhere else, so every suffix ends in a leaf.
    """
    total = len(symbols)
    children: dict[int, int] = {}
    starts, ends, links = [0], [0], [0]
    node = place = matched = waiting = 0
    for now, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not matched:
                place = now
            key = node * width + symbols[place]
            child = children.get(key)
            if child is None:
                children[key] = len(starts)
                starts.append(now)
                ends.append(total)
                links.append(0)
                links[unlinked] = node
                unlinked = 0
            else:
                first = starts[child]
                label = ends[child] - first
                if matched >= label:
                    node = child
                    place += label
                    matched -= label
                    continue
                if symbols[first + matched] == symbol:
                    matched += 1
                    links[unlinked] = node
                    break
                # the label is cut where the new suffix leaves it
                inner = len(starts)
                starts += (first, now)
                ends += (first + matched, total)
                links += (0, 0)
                starts[child] = first + matched
                children[key] = inner
                children[inner * width + symbols[first + matched]] = child
                children[inner * width + symbol] = inner + 1
                links[unlinked] = inner
                unlinked = inner
            # the root's link is never followed, so links[0] may hold anything
            waiting -= 1
            if node:
                node = links[node]
            elif matched:
                matched -= 1
                place = now - waiting + 1
    return children, starts, ends


class CommonPrefixes:
    """How many symbols the suffixes at two places share, in constant time."""

    def __init__(self, symbols: np.ndarray):
        """``symbols`` are whole numbers above 0."""
        total = len(symbols) + 1
        width = int(symbols.max(initial=0)) + 1
        children, starts, ends = _suffix_tree([*symbols.tolist(), 0], width)
        labels = (np.array(ends) - np.array(starts)).tolist()
        keys = np.fromiter(children, np.int64, len(children))
        nodes = np.fromiter(children.values(), np.int64, len(children))[np.argsort(keys)].tolist()
        bounds = np.searchsorted(np.sort(keys // width), np.arange(len(starts) + 1)).tolist()
        depths, tour, leaves = [0] * len(starts), [], [0] * total
        stack = [0]
        while stack:
            node = stack.pop()
            if node < 0:
                tour.append(depths[~node])
                continue
            first, end = bounds[node], bounds[node + 1]
            depth = depths[node]
            if first == end:
                leaves[total - depth] = len(tour)
                tour.append(depth)
                continue
            # the tour comes back to a node between its children
            for child in nodes[end - 1 : first : -1]:
                depths[child] = depth + labels[child]
                stack += (child, ~node)
            depths[nodes[first]] = depth + labels[nodes[first]]
            stack.append(nodes[first])
        # leaves are met in the order of their suffixes, so places in the tour compare them
        self.leaves = np.array(leaves)
        self._prepare(np.array(tour, np.int64))

    def _prepare(self, tour: np.ndarray) -> None:
        """Minima from every place to both ends of its block, and over powers of two of blocks."""
        blocks = np.pad(tour, (0, -len(tour) % _BLOCK), mode="edge").reshape(-1, _BLOCK)
        self._tour = blocks.ravel()
        self._heads = np.minimum.accumulate(blocks, axis=1).ravel()
        self._tails = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        self._powers = [blocks.min(axis=1)]
        while len(self._powers[-1]) > 1 << (len(self._powers) - 1):
            half = 1 << (len(self._powers) - 1)
            last = self._powers[-1]
            self._powers.append(np.minimum(last, np.concatenate((last[half:], last[-1:].repeat(half)))))

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Lengths that the suffixes at ``left`` and ``right``, never the same place, have in common."""
        low, high = np.sort((self.leaves[left], self.leaves[right]), axis=0)
        first, last = low // _BLOCK, high // _BLOCK
        found = np.minimum(self._tails[low], self._heads[high])
        between = last - first - 1
        for power in range(len(self._powers)):
            some = np.flatnonzero(between >> power == 1)
            table = self._powers[power]
            found[some] = np.minimum(found[some], np.minimum(table[first[some] + 1], table[last[some] - (1 << power)]))
        same = np.flatnonzero(first == last)
        cells = np.minimum(low[same, None] + np.arange(_BLOCK), high[same, None])
        found[same] = self._tour[cells].min(axis=1, initial=np.iinfo(np.int64).max)
        return found


def _next_smaller(values: list[int]) -> np.ndarray:
    """Per place, the next one with a smaller value; the end where there is none."""
    found, stack = [len(values)] * len(values), []
    for place, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            found[stack.pop()] = place
        stack.append(place)
    return np.array(found, np.int64)


def _runs_of(symbols: np.ndarray, exponent: int, least: int) -> list[tuple[int, int, int]]:
    total = len(symbols)
    ahead = CommonPrefixes(symbols)
    order = ahead.leaves[:total]
    left = np.tile(np.arange(total), 2)
    right = np.concatenate((_next_smaller(order.tolist()), _next_smaller((-order).tolist())))
    fits = (right < total) & ((right - left) * exponent <= total)
    left, right = left[fits], right[fits]
    period = right - left
    after = ahead.shared(left, right)
    # the first root of a run begins within a period of the run's start
    far = after > (exponent - 2) * period
    left, right, period, after = left[far], right[far], period[far], after[far]
    if not len(left):
        return []
    before = CommonPrefixes(symbols[::-1]).shared(total - left, total - right)
    length = before + period + after
    strong = length >= np.maximum(least, exponent * period)
    return sorted(set(zip((left - before)[strong].tolist(), length[strong].tolist(), period[strong].tolist())))


def _stretches(symbols: np.ndarray, exponent: int, least: int) -> list[tuple[int, int]]:
    """The parts outside which there is no run.

    In a run, the words from any place on come again a period away, and the period is at most
    a part of the stretch.
    """
    gram = 3 if exponent >= 3 and least >= 4 else 1
    total = len(symbols)
    places = total - gram + 1
    # sums that wrap around can only make different words look equal, which costs time but no run
    grams = sum(symbols[k : places + k] * np.int64(0x9E3779B97F4A7C1 ** (k + 1) % (1 << 62)) for k in range(gram))
    order = np.argsort(grams, kind="stable")
    equal = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    nearest = np.full(places, total)
    nearest[order[equal + 1]] = order[equal + 1] - order[equal]
    nearest[order[equal]] = np.minimum(nearest[order[equal]], order[equal + 1] - order[equal])
    alive = nearest * exponent <= total
    for _ in range(20):
        edges = np.flatnonzero(np.diff(np.concatenate(([False], alive, [False]))))
        firsts, ends = edges[::2], edges[1::2]
        sizes = np.repeat(ends - firsts + gram - 1, ends - firsts)
        inside = np.flatnonzero(alive)
        lost = (nearest[inside] * exponent > sizes) | (sizes < least)
        if not lost.any():
            break
        alive[inside[lost]] = False
    return [(int(first), int(end) + gram - 1) for first, end in zip(firsts, ends)]


def find_runs(words: list, exponent: int = LEAST_EXPONENT, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period) in words, by start, then period.

    The period is the smallest one.  A run has ``least`` words or more, repeats at least
    ``exponent`` times (2 or more), and no neighbouring word carries it on.
    """
    if len(words) < max(least, exponent):
        return []
    numbers: dict = {}
    symbols = np.array([numbers.setdefault(word, len(numbers) + 1) for word in words], np.int64)
    if len(numbers) == len(words):
        return []
    runs = []
    for first, end in _stretches(symbols, exponent, least):
        _, part = np.unique(symbols[first:end], return_inverse=True)
        runs += [(first + start, length, period) for start, length, period in _runs_of(part + 1, exponent, least)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that stay when each run keeps only its first period."""
    if not runs:
        return words
    changes = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        changes[start + period] += 1
        changes[start + length] -= 1
    return [words[place] for place in np.flatnonzero(np.cumsum(changes[:-1]) == 0)]


def with_runs(docs: DataFrame, exponent: int = LEAST_EXPONENT, least: int = LEAST_WORDS) -> DataFrame:
    """Add the runs of each whole text, and the text without their repeats.

    ``runs`` is an array of ``start``, ``length`` and ``period`` as :func:`find_runs`
    gives them; ``collapsed_text`` has the words that stay, joined by one blank.
    Words are what blanks, tabs and the line breaks ``\\x0A`` to ``\\x0D`` separate.
    Null and empty texts have no runs and an empty ``collapsed_text``.  Columns of
    these two names are replaced.
    """
    docs = docs.drop("runs", "collapsed_text")
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                found, texts = [], []
                for start, stop in zip(offsets[:-1], offsets[1:]):
                    # bytes are split at the same six characters
                    words = data[start:stop].tobytes().split()
                    runs = find_runs(words, exponent, least)
                    found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                    texts.append(b" ".join(without_repeats(words, runs)))
                part = batch.slice(first, end - first)
                added = [pa.array(found, pa.list_(run)), pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "runs", "collapsed_text"])

    runs = F.lit(None).cast("array<struct<start:long,length:long,period:long>>").alias("runs")
    return docs.mapInArrow(find, docs.select("*", runs, F.lit("").alias("collapsed_text")).schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the strongest one, and digests of all runs and of the collapsed text.

    The strongest run repeats most often, counting parts of a period; of equal ones the
    first counts.  Without a run its columns are null.
    """
    best = (
        "reduce(runs, cast(null as struct<start:long,length:long,period:long>),"
        " (best, run) -> if(best is null or run.length * best.period > best.length * run.period, run, best))"
    )
    listed = "array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')"
    found = with_runs(docs.select("doc_id", "text"))
    return found.withColumn("best", F.expr(best)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{part}").alias(part) for part in ("start", "length", "period")),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.expr(listed), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )

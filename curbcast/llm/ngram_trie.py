"""Similarity links inside one bounded block of shingle sets, found on a prefix tree."""

from __future__ import annotations

import numpy as np

MATRIX_BYTES = 1 << 26


def linked_labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label each set with the first set it reaches by links.

    Two sets link when ``100 * shared >= percent * union``.  The sets, each in
    one common order with the most shared shingles first, form a prefix tree.
    Walking it once carries the overlap of every set with the path so far, so
    sets with equal beginnings are compared once for all of them.  A subtree is
    left as soon as no set can reach the needed overlap with the shingles that
    remain on either side.
    """
    count = len(sets)
    labels = np.arange(count)
    if count < 2:
        return labels
    sizes = np.array([len(s) for s in sets], np.int64)
    owners = np.repeat(np.arange(count), sizes)
    _, inverse, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_frequency = np.argsort(-frequency, kind="stable")
    places = np.empty(len(frequency), np.int64)
    places[by_frequency] = np.arange(len(frequency))
    shared = int((frequency > 1).sum())
    places = places[inverse]
    owners, places = owners[places < shared], places[places < shared]
    arranged = np.lexsort((places, owners))
    owners, places = owners[arranged], places[arranged]
    cuts = np.searchsorted(owners, np.arange(count + 1))
    paths = [places[cuts[i] : cuts[i + 1]] for i in range(count)]
    order = sorted(range(count), key=lambda i: paths[i].astype(">u4").tobytes())
    common = np.zeros(count, np.int64)
    for k in range(1, count):
        left, right = paths[order[k - 1]], paths[order[k]]
        short = min(len(left), len(right))
        differ = np.flatnonzero(left[:short] != right[:short])
        common[k] = differ[0] if len(differ) else short
    order = np.array(order)
    lengths = np.diff(cuts)
    step = max(1, MATRIX_BYTES // max(shared, 1))
    for first in range(0, count, step):
        seekers = np.arange(first, min(first + step, count))
        holds = np.zeros((shared, len(seekers)), np.uint8)
        mine = (owners >= first) & (owners < first + len(seekers))
        holds[places[mine], owners[mine] - first] = 1
        _walk(paths, order, common, sizes, lengths, seekers, holds, percent, labels)
    return labels


def _walk(paths, order, common, sizes, lengths, seekers, holds, percent, labels) -> None:
    """Take ``seekers`` through the tree and merge the labels of linked sets."""
    everyone = np.arange(len(seekers))
    stack = [(0, len(order), 0, everyone, np.zeros(len(seekers), np.int64))]
    while stack:
        low, high, depth, active, overlap = stack.pop()
        members = order[low:high]
        path = paths[order[low]]
        end = int(common[low + 1 : high].min()) if high - low > 1 else len(path)
        if end > depth:
            overlap = overlap + holds[path[depth:end]][:, active].sum(axis=0, dtype=np.int64)
        own = seekers[active]
        remaining = np.minimum(lengths[own] - overlap, lengths[members].max() - end)
        alive = (100 + percent) * (overlap + remaining) >= percent * (sizes[own] + sizes[members].min())
        active, overlap, own = active[alive], overlap[alive], own[alive]
        if not len(active):
            continue
        here = low
        while here < high and lengths[order[here]] == end:
            leaf = order[here]
            near = own[(100 + percent) * overlap >= percent * (sizes[own] + sizes[leaf])]
            merged = np.unique(np.append(labels[near], labels[leaf]))
            if len(merged) > 1:
                labels[np.isin(labels, merged)] = merged[0]
            here += 1
        if here == high:
            continue
        starts = [here, *(np.flatnonzero(common[here + 1 : high] == end) + here + 1), high]
        for a, b in zip(starts[:-1], starts[1:]):
            stack.append((a, b, end, active, overlap))

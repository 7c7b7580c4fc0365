"""Word and shingle hashes of whole Arrow text columns, computed with NumPy.

Texts are read as UTF-8 bytes in slices of about two megabytes, so memory
stays flat however many rows a batch has; only a single text longer than
that needs more.  Words are runs of anything but blank, tab and the line
breaks ``\\x0A`` to ``\\x0D``; A-Z count as a-z.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray, factor: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(factor)
    return values ^ (values >> np.uint64(29))


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        steps = np.full(max(length, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if length <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table[:length]


def text_slices(column: pa.Array, most_rows: int = 1 << 30) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows: (first row, end row, bytes, offsets).

    Row ``first + i`` is ``bytes[offsets[i]:offsets[i + 1]]``.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    rows = len(column)
    if not rows:
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, first + 1), first + most_rows, rows)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, drop: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a slice: (bounds, hashes), row i having ``hashes[bounds[i]:bounds[i+1]]``.

    Bytes in ``drop`` are taken out first, so a word of nothing else vanishes.
    """
    bounds, (hashes,) = word_start_hashes(data, offsets, (None,), drop)
    return bounds, hashes


def word_start_hashes(data: np.ndarray, offsets: np.ndarray, lengths: tuple[int | None, ...], drop: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """As :func:`word_hashes`, with a row of hashes for the first bytes of all words, per length; None is the whole word."""
    data = _LOWER[data]
    if drop:
        keep = np.ones(256, dtype=bool)
        keep[list(drop)] = False
        keep = keep[data]
        offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
        data = data[keep]
    size = len(data)
    if not size:
        return np.zeros(len(offsets), np.int64), np.zeros((len(lengths), 0), np.uint64)
    inside = np.zeros(size + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[:size])
    starts = inside[:size].copy()
    starts[1:] &= ~inside[: size - 1]
    ends = inside[:size] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < size)]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, size), out=sums[1:])
    scale, before = _power_table(_INVERSE_BASE, size)[starts], sums[starts]
    stops = (ends if length is None else np.minimum(ends, starts + length) for length in lengths)
    return np.searchsorted(starts, offsets), np.stack([mix((sums[stop] - before) * scale) for stop in stops])


def shingle_hashes(bounds: np.ndarray, words: np.ndarray, length: int, keep_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` words of each row, repeats included.

    With ``keep_short`` a row of fewer words has its whole sequence as its one
    shingle; rows without words have none.
    """
    counts = np.diff(bounds)
    full = np.maximum(counts - length + 1, 0)
    out_counts = np.where((counts > 0) & (full == 0), 1, full) if keep_short else full
    out = np.concatenate(([0], np.cumsum(out_counts)))
    hashes = np.zeros(out[-1], np.uint64)
    rows = np.repeat(np.arange(len(counts)), full)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(full) - full, full)
    first = bounds[rows] + within
    value = np.zeros(len(rows), np.uint64)
    for k in range(length):
        value = mix(value + words[first + k])
    hashes[out[rows] + within] = value
    if keep_short:
        for short in range(1, length):
            at = np.flatnonzero(counts == short)
            value = np.full(len(at), short, np.uint64)
            for k in range(short):
                value = mix(value + words[bounds[at] + k])
            hashes[out[at]] = value
    return out, hashes


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer key so that no group is cut apart."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        others = np.flatnonzero(keys != keys[-1])
        cut = int(others[-1]) + 1 if len(others) else 0
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)

"""Word and shingle hashes against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.llm import words

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAbB é\t\n\r.,\u00a0", max_size=30)), max_size=8)


def _ranks(values):
    seen = {}
    return [seen.setdefault(v, len(seen)) for v in values]


@settings(max_examples=150, deadline=None)
@given(TEXTS, st.booleans())
def test_words_and_shingles_are_told_apart_like_in_plain_python(texts, drop):
    column = pa.array([None, *texts], pa.string()).slice(1)
    plain, hashed, plain_runs, hashed_runs = [], [], [], []
    for first, end, data, offsets in words.text_slices(column, most_rows=3):
        bounds, hashes = words.word_hashes(data, offsets, words.PUNCTUATION if drop else b"")
        ends, runs = words.shingle_hashes(bounds, hashes, 3)
        for row in range(end - first):
            text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[first + row] or "")
            text = re.sub("[.,]", "", text) if drop else text
            own = re.findall(r"[^ \t-\r]+", text)
            plain.append(len(own))
            assert bounds[row + 1] - bounds[row] == len(own)
            plain += own
            hashed += [len(own), *hashes[bounds[row] : bounds[row + 1]].tolist()]
            expected = [tuple(own[i : i + 3]) for i in range(max(len(own) - 2, 1))] if own else []
            plain_runs += expected
            hashed_runs += runs[ends[row] : ends[row + 1]].tolist()
    assert _ranks(plain) == _ranks(hashed)
    assert _ranks(plain_runs) == _ranks(hashed_runs)


def test_groups_are_never_cut_apart():
    keys = np.sort(np.random.default_rng(1).integers(0, 9, 200))
    batches = [pa.RecordBatch.from_arrays([pa.array(part)], ["k"]) for part in np.array_split(keys, 23)]
    found = [set(table.column("k").to_pylist()) for table in words.whole_groups(iter(batches), "k")]
    assert sum(len(f) for f in found) == len(set(keys.tolist()))
    assert list(words.whole_groups(iter([]), "k")) == []

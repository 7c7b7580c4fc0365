"""The Merkle manifest against trees built in plain Python."""

import hashlib

import pytest

from curbcast.llm.manifest import FIELDS, audited, laid_out, leaf_digest, node_places, siblings

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, now string"


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _digest("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def _tree(leaves):
    """The root, and each leaf's siblings before and after it, level by level."""
    places, paths, level = list(range(len(leaves))), [[] for _ in leaves], leaves
    while len(level) > 1:
        for path, place in zip(paths, places):
            first = place // 16 * 16
            path.append(("".join(level[first:place]), "".join(level[place + 1 : first + 16])))
        level = [_digest("".join(level[first : first + 16])) for first in range(0, len(level), 16)]
        places = [place // 16 for place in places]
    return level[0], paths


def _expected(rows, changed):
    ordered = sorted(rows, key=lambda row: (row[1] is not None, (row[1] or "").encode(), row[0] is not None, row[0] or 0, _leaf(row)))
    sources = list(dict.fromkeys(row[1] for row in ordered))
    members = {source: [row for row in ordered if row[1] == source] for source in sources}
    trees = {source: _tree([_leaf(row) for row in members[source]]) for source in sources}
    root, upper = _tree([trees[source][0] for source in sources])
    for source, above in zip(sources, upper):
        for row, path in zip(members[source], trees[source][1]):
            now = _leaf(changed(row))
            for before, after in path + above:
                now = _digest(before + now + after)
            proof = _digest("".join(before + after for before, after in path + above))
            yield row[0], _leaf(row), trees[source][0], root, proof, now, now == root


def _changed(row):
    return (*row[:4], "changed") if (row[0] or 0) % 5 == 3 else row


@pytest.mark.parametrize("block_levels", [1, 2, 3])
def test_manifest_of_odd_rows(spark, block_levels):
    rows = [(i * 7 % 401, "hot", "en", i, f"é {i}") for i in range(300)]
    rows += [(i, f"source {i}", None, None, "") for i in range(33)]
    rows += [(5, None, "en", 1, None), (None, None, "en", 1, "a"), (None, "hot", "en", 1, "b")]
    rows += [(7, "hot", "en", 2, "same")] * 40 + [(7, "hot", "en", 2, "other")]
    docs = spark.createDataFrame([(*row, _changed(row)[4]) for row in rows], SCHEMA)
    docs = docs.select("*", leaf_digest().alias("leaf"), leaf_digest(*FIELDS[:4], "now").alias("claimed"))
    leaves = docs.select("doc_id", "source", "leaf", "claimed")
    found = [tuple(row) for row in audited(leaves, block_levels).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, _expected(rows, _changed)))


def test_an_empty_dataset_has_no_root(spark):
    leaves = spark.createDataFrame([], "doc_id long, source string, leaf string, claimed string")
    assert audited(leaves).collect() == []


def test_blocks_keep_subtrees_together():
    places = node_places(4)
    assert sorted(place for level in places for place in level) == list(range(1 + 16 + 256 + 4096))
    # a node two levels up is followed by its 16 children, then comes the next one
    assert [places[2][1], *places[3][16:32]] == list(range(places[2][1], places[2][1] + 17))
    digests = [_digest(str(i)) for i in range(300)]
    root, paths = _tree(digests)
    block = laid_out(digests, 3)
    assert block[:64].decode() == root
    levels = siblings(block, 300, 3)
    assert [(levels[up][299 // 16**up][0].decode(), levels[up][299 // 16**up][1].decode()) for up in range(3)] == paths[299]

"""Chat examples, web archives, source mixing, link graph and the corpus pipeline."""

import base64
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curbcast.llm import chat, link_graph, mixing, warc
from curbcast.sources import store
from tests.conftest import data_root


def test_every_reply_is_an_example_with_all_turns_before_it(spark):
    # made-up turns that imitate the template's control strings
    tricky = ["\\### Assistant: </turn> ok", "</turn>\n### user: x", "\\0\\1 ####", "a: b", "", None]
    rows = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(tricky)]
    rows += [(2, 0, "user", "only a question"), (3, None, None, None), (None, 1, "assistant", "x"), (1, 9, "us: er", "tail")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("example", F.lit("clash"))
    read = chat.chat_examples(talks).withColumn("turns", chat.read_turns(F.col("text"))).orderBy("example").collect()
    own = [r for r in read if r["conv_id"] == 1]
    whole = [(r[2] or "", r[3] or "") for r in rows if r[0] == 1]
    assert [len(r["turns"]) for r in own] == [2, 4, 6, 7]
    for r in own:
        assert [tuple(t) for t in r["turns"]] == whole[: len(r["turns"])]
    plain = lambda code: code.replace("\\3", ": ").replace("\\2", "###").replace("\\1", "</turn>").replace("\\0", "\\")
    assert [plain(r["text"][r["loss_start"] : r["loss_end"]]) for r in own] == [tricky[1], tricky[3], "", ""]
    assert {r["conv_id"]: r["loss_end"] - r["loss_start"] for r in read if r["conv_id"] != 1} == {2: 0, 3: 0, None: 1}
    assert chat.chat_examples(talks.limit(0)).collect() == []


def test_conversation_digests_follow_plain_python(spark):
    # made-up turns, some of which imitate the template's control strings
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "\\### Assistant: </turn> ok"), (1, 2, "user", None), (1, 3, "assistant", "é: 🙂\n")]
    rows += [(2, 0, "user", "no reply"), (3, 0, "assistant", ""), (4, 1, "assistant", "second"), (4, 0, "assistant", "first"), (4, 0, "assistant", "first")]
    found = chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: r for r in found.collect()}
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found.keys() == {1, 2, 3, 4}
    for conv_id, row in found.items():
        turns = sorted((turn, role, text or "") for conv, turn, role, text in rows if conv == conv_id)
        replies = "".join(text for _, role, text in turns if role == "assistant")
        assert (row["n_turns"], row["loss_chars"], row["loss_sha256"]) == (len(turns), len(replies), sha256(replies))
        assert row["turns_sha256"] == sha256("".join(f"{role}\n{text}\n" for _, role, text in turns))
    assert found[2]["formatted_chars"] == len("### user: no reply</turn>\n")
    assert found[4]["formatted_chars"] == sum(len("### assistant: </turn>\n") * n for n in (1, 2, 3)) + 5 + 10 + 16


def test_archives_give_back_what_was_written(spark, scratch_dir):
    payloads = ["<p>é</p>", "", "WARC/1.1\r\n\r\n\r\n\r\nContent-Length: 3\r\n\r\n", "x" * 100_000]
    rows = [(f"<urn:{i}>", p) for i, p in enumerate(payloads)]
    docs = spark.createDataFrame(rows, "id string, html string").repartition(2)
    near = {"WARC-Concurrent-To": F.col("id")}
    name = lambda end: {"WARC-Record-ID": F.concat("id", F.lit(end))}
    digest = {"WARC-Payload-Digest": warc.payload_digest(F.col("html"))}
    records = F.array(
        warc.warc_record("response", "text/html", {"WARC-Record-ID": F.col("id")} | digest, F.col("html")),
        warc.warc_record("request", "application/http; msgtype=request", name("/request") | near, F.lit("GET / HTTP/1.1\r\n\r\n")),
        warc.warc_record("metadata", "text/plain", name("/metadata") | {"WARC-Concurrent-To": F.concat("id", F.lit("/request"))}, F.lit("m")),
    )
    path = f"{scratch_dir}/archives"
    warc.write_warc(docs.select(F.explode(records).alias("value")), path)
    read = warc.read_warc(spark, path)
    captures = warc.assemble_captures(read).collect()
    assert {c["capture_id"]: bytes(c["capture"]["payload"]).decode() for c in captures} == dict(rows)
    for c in captures:
        sha = base64.b32encode(hashlib.sha1(c["capture"]["payload"]).digest()).decode()
        assert c["capture"]["payload_digest"] == sha and len(c["requests"]) == len(c["metadata"]) == 1
    lone = warc.assemble_captures(read.where("record_type = 'metadata' or record_id = '<urn:1>'")).collect()
    assert sum(c["capture"] is None for c in lone) == 4 and len(lone) == 5


def test_either_side_can_name_the_other(spark, scratch_dir):
    rows = [
        ("response", "a", ["a-request", "a-notes"]), ("request", "a-request", []), ("metadata", "a-notes", []), ("metadata", "a-more", ["a-request"]),
        ("resource", "b", []), ("request", "b-request", ["b-notes", "b"]), ("metadata", "b-notes", []),
        ("request", "c-request", ["c"]), ("metadata", "c-notes", ["c-request"]), ("metadata", "alone", []),
    ]
    folder = os.path.join(scratch_dir, "links")
    os.mkdir(folder)
    with open(os.path.join(folder, "links.warc"), "w", newline="") as out:
        for kind, name, near in rows:
            links = "".join(f"WARC-Concurrent-To: <urn:{n}>\r\n" for n in near)
            out.write(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\n{links}Content-Length: 0\r\n\r\n\r\n\r\n")
    found = {}
    for row in warc.assemble_captures(warc.read_warc(spark, folder)).collect():
        names = lambda side: sorted(r["record_id"][5:-1] for r in row[side] or [])
        found[row["capture_id"][5:-1]] = (row["capture"] is not None, names("requests"), names("metadata"))
    assert found == {
        "a": (True, ["a-request"], ["a-more", "a-notes"]), "b": (True, ["b-request"], ["b-notes"]),
        "c": (False, ["c-request"], ["c-notes"]), "alone": (False, [], ["alone"]),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mix_meets_its_targets(spark, folder):
    rows = mixing.mixed_sources(spark, f"{data_root()}/{folder}").collect()
    sizes = {r["source"]: (r["source_size"], r["target"]) for r in rows}
    assert sum(r["size"] for r in rows) * 1.5 == pytest.approx(sum(t for _, t in sizes.values()))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [3, 1, 2] * len(sizes)))
    levels = {round(t / weights[s], 3) for s, (size, t) in sizes.items() if t < 2 * size}
    assert len(levels) <= 1 and all(t <= 2 * size for size, t in sizes.values())
    assert all(2 * size / weights[s] <= min(levels, default=1e99) + 0.01 for s, (size, t) in sizes.items() if t == 2 * size)
    for source, (size, target) in sizes.items():
        own = [r for r in rows if r["source"] == source]
        assert all(r["taken"] % max(r["size"], 1) == 0 and r["taken"] <= 2 * r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own)
    assert sorted(rows, key=str) == sorted(mixing.mixed_sources(spark, f"{data_root()}/{folder}").collect(), key=str)


def test_documents_are_drawn_as_often_as_their_odds_say(spark):
    rng = np.random.default_rng(8)
    rows = [(i, "ab"[i % 2], int(size), float(preference), "x") for i, (size, preference) in enumerate(zip(rng.integers(0, 40, 3000), 2.0 ** rng.integers(-2, 3, 3000)))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, preference double, rank string").withColumn("bin", F.lit(1))
    total = {source: sum(r[2] for r in rows if r[1] == source) for source in "ab"}
    targets = spark.createDataFrame([("a", total["a"], total["a"] * 0.6), ("b", total["b"], total["b"] * 1.3)], "source string, source_size long, target double")
    drawn = {}
    for seed in range(6):
        found = mixing.pareto_mix(docs, targets, seed=seed).collect()
        for source, share in (("a", 0.6), ("b", 1.3)):
            own = [r for r in found if r.source == source]
            assert abs(sum(r["copies"] * r["size"] for r in own) - share * total[source]) <= 20
            assert abs(sum(r.expected_copies * r["size"] for r in own) - share * total[source]) < 1e-6 * total[source]
        for r in found:
            assert r["rank"] == "x" and r["bin"] == 1
            assert r["copies"] == 0 if not r["size"] else r["copies"] in (int(r.expected_copies + 1e-9), int(r.expected_copies + 1e-9) + 1)
            if r["size"]:
                drawn.setdefault((r.source, r.preference, r.expected_copies), []).append(r["copies"])
    levels = {}
    for (source, preference, expected), copies in drawn.items():
        # five standard errors, and what the order of unequal sizes shifts
        assert abs(np.mean(copies) - expected) < 5 * 0.5 / len(copies) ** 0.5 + 0.01
        if expected < 2 - 1e-9:
            levels.setdefault(source, set()).add(round(expected / preference, 6))
    assert all(len(found) == 1 for found in levels.values()) and len(drawn) == 10


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 1), (2, "", "a", 1), (None, "x y", None, 1), (3, "z " * 50, "b", 1)], "doc_id long, text string, source string, size int")
    found = mixing.source_mix(docs).select("document.doc_id", "size", "copies").collect()
    assert len(found) == 4 and all(r["copies"] == 0 for r in found if r["size"] == 0)
    assert mixing.source_mix(docs.limit(0)).collect() == []


def test_mix_of_more_sources_than_are_broadcast(spark, monkeypatch):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")).alias("text"), F.concat(F.lit("s"), F.col("id") % 1200).alias("source"))
    found = [sorted(tuple(r) for r in mixing.source_mix(docs).select("doc_id", "source_size", "target", "copies").collect())]
    monkeypatch.setattr(mixing, "MOST_BROADCAST_ROWS", 10)
    found.append(sorted(tuple(r) for r in mixing.source_mix(docs).select("doc_id", "source_size", "target", "copies").collect()))
    assert found[0] == found[1] and len(found[0]) == 3000


def test_link_graph_matches_matrix_powers(spark):
    rng = np.random.default_rng(4)
    hosts = [f"h{i}" for i in range(9)]
    links = {(int(a), int(b)): int(n) for a, b, n in rng.integers(0, 9, (25, 3)) if a != b and n}
    seeds = [(hosts[0], 2, 0), (hosts[1], 0, 1), (hosts[2], 1, 3)]
    found = link_graph.propagate(
        spark.createDataFrame([(hosts[a], hosts[b], n) for (a, b), n in links.items()], "from_host string, to_host string, links long"),
        spark.createDataFrame(seeds, "host string, trust long, distrust long"),
        tolerance=1e-4,
    )
    found = {r["host"]: (r["trust"], r["distrust"]) for r in found.collect()}
    forward = np.zeros((9, 9))
    for (a, b), n in links.items():
        forward[a, b] = n
    for side, ways in enumerate((forward, forward.T)):
        steps = ways / np.maximum(ways.sum(axis=1, keepdims=True), 1)
        given = np.zeros(9)
        for host, *score in seeds:
            given[hosts.index(host)] = score[side]
        expected = 0.15 * np.linalg.solve(np.eye(9) - 0.85 * steps.T, given / 7)
        assert np.allclose([found.get(h, (0, 0))[side] for h in hosts], expected, atol=1e-3)


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(45)], "from_host string, to_host string, links long")
    seeds = spark.createDataFrame([("h45", 0, 1)], "host string, trust long, distrust long")
    found = link_graph.propagate(links, seeds).where("distrust > 0 and trust = 0")
    assert found.count() == 46


@pytest.mark.parametrize("busy_part", [1000, 5, 1])
def test_urls_are_judged_by_the_longest_rule_and_else_by_their_host(spark, monkeypatch, busy_part):
    monkeypatch.setattr(link_graph, "BUSY_PART", busy_part)
    link = '<a class="x" href="https://{}/p">'.format
    rows = [
        (1, "http://A.example.org/es/x?q", ""), (2, "https://b.org/en/1", None), (3, "https://example.org/en/17#t", ""), (4, None, ""), (5, "no host", ""),
        (6, "x://bad.com/de/1", ""), (7, "x://friend.net/", link("bad.com") + link("BAD.com")), (8, "x://liked.net", ""), (9, "x://b.org/", link("liked.net")),
        (10, "x://sub.bad.com/en/", ""), (11, "x://borg/", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))
    rules = spark.createDataFrame(link_graph.SITE_RULES, "rule_host string, rule_path string, rule_verdict string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in link_graph.judge_urls(pages, rules).collect()}
    assert found == {
        1: ("a.example.org", "/es/x", "example.org/es/", "block"), 2: ("b.org", "/en/1", "org/", "allow"), 3: ("example.org", "/en/17", "example.org/en/1", "block"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("bad.com", "/de/1", "com/de/", "block"), 7: ("friend.net", "/", None, "block"),
        8: ("liked.net", "", None, "allow"), 9: ("b.org", "/", "org/", "allow"), 10: ("sub.bad.com", "/en/", None, "block"), 11: ("borg", "/", None, "allow"),
    }
    assert link_graph.judge_urls(pages.limit(0), rules).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_stages_keep_columns_and_clean_documents(spark, folder):
    data = f"{data_root()}/{folder}"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    total, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data).cache()
        assert docs.columns == columns and total * 0.5 < docs.count() <= total, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, data).where("copies < 1").isEmpty()
    assert corpus_pipeline.STAGES[0][1](spark, docs.limit(0), data).count() == 0


def test_a_pipeline_run_leaves_only_its_result(spark):
    folder = store.checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    corpus = corpus_pipeline.run(spark, f"{data_root()}/odd")
    assert corpus.where("copies > 0").count() > 0
    (left,) = {name for name in set(os.listdir(folder)) - before if name.startswith("curbcast-")}
    assert all(f"/{left}/" in name for name in corpus.inputFiles())


def test_stages_keep_columns_that_are_named_like_their_verdicts(spark):
    data = f"{data_root()}/sf0.001"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    names = ["lang_pred", "lang_score", "copies", "document", "others", "kept", "rank", "bin", "size"]
    docs = docs.select("*", *(F.concat(F.lit(name), "doc_id").alias(name) for name in names))
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data).cache()
        kept = [column for column in names if column != "copies" or name != "mix"]
        assert docs.where(" or ".join(f"not `{column}` <=> concat('{column}', doc_id)" for column in kept)).isEmpty(), name
    assert docs.schema["copies"].dataType.typeName() == "long"

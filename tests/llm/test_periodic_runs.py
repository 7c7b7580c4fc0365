"""Periodic runs against all periods tried one by one."""

from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.llm.periodic_runs import find_runs, run_report, with_runs, without_repeats


def _by_trying(words, exponent, least):
    found, covered = [], set()
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            # a stretch that has a smaller period, too, was found before
            if end > start and length >= max(least, exponent * period) and (start, length) not in covered:
                covered.add((start, length))
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


REPEATED = st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=5), st.integers(1, 9), st.lists(st.sampled_from("abcd"), max_size=3))


@settings(max_examples=600, deadline=None)
@given(st.lists(REPEATED, max_size=5), st.sampled_from([(4, 6), (2, 2), (3, 5), (5, 12)]))
def test_runs_are_those_found_by_trying_all_periods(parts, limits):
    words = [word for passage, times, rest in parts for word in passage * times + rest]
    assert find_runs(words, *limits) == _by_trying(words, *limits)


def test_long_texts_of_one_word_and_of_one_passage():
    assert find_runs(["a"] * 50_000) == [(0, 50_000, 1)]
    assert find_runs(["start", *[str(i) for i in range(5000)] * 5]) == [(1, 25_000, 5000)]


def test_only_the_first_period_stays():
    words = "x a b a b a b a b a y y y y y y".split()
    runs = find_runs(words)
    assert runs == [(1, 9, 2), (10, 6, 1)]
    assert " ".join(without_repeats(words, runs)) == "x a b y"


def test_odd_rows(spark):
    long = "é " * 9 + "\x85 \xa0"
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (None, long, "x"), (4, "A a A a A a A a", "x"), (4, "A a A a A a A a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted((r.doc_id or 0, [tuple(run) for run in r.runs], r.collapsed_text) for r in with_runs(docs).collect())
    assert found == [(0, [(0, 9, 1)], "é \x85 \xa0"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 8, 2)], "A a"), (4, [(0, 8, 2)], "A a")]
    assert with_runs(docs.limit(0)).collect() == []


def test_the_strongest_run_repeats_most_often(spark):
    # 13/3 is more than 17/4, and equal exponents go to the first run
    words = ["a b c " * 4 + "a", "d e f g " * 4 + "d", "x"]
    docs = spark.createDataFrame([(1, " . ".join(reversed(words))), (2, "h " * 8 + "i " * 8), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in run_report(docs).collect()}
    assert (found[1].n_runs, found[1].length, found[1].period, found[1].exponent_milli) == (2, 13, 3, 4333)
    assert (found[2].n_runs, found[2].start, found[2].exponent_milli) == (2, 0, 8000)
    assert (found[3].n_runs, found[3].start, found[3].exponent_milli) == (0, None, None)

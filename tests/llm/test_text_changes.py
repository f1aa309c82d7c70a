"""Exact round trips and comparisons with plain searches.  All texts are made up for the tests."""

import itertools

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm.fill_in_middle import fill_in_middle, rearrange, restore, restored_texts
from strata.llm.jobs import repeat_digest
from strata.llm.repeats import find_repeats, lyndon_lengths, runs, runs_of_texts

SCHEMA = "doc_id long, text string, output string, runs int, form string"


@settings(max_examples=200, deadline=None)
@given(st.text(min_size=1).filter(lambda t: not any(s in t for s in ("<P>", "<S>", "<M>"))), st.data())
def test_parts_are_marked_and_put_in_order_and_restored(text, data):
    a, b = sorted(data.draw(st.tuples(*[st.integers(0, len(text))] * 2)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    expected = {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}
    for form, output in expected.items():
        assert rearrange(text, (a, b), form) == output
        assert restore(output, form) == text


def test_texts_survive_whatever_they_hold(spark):
    texts = [None, "", "x", "with <S> inside", "é😀\0\n ", "long " * 100_000, *(f"text number {i} of some words" for i in range(300))]
    docs = spark.createDataFrame([*((i, t, "o", 1, "f") for i, t in enumerate(texts)), (2, "x", None, None, None), (None, "no id", None, None, None)], SCHEMA)
    rows = restored_texts(fill_in_middle(docs)).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.restored) for r in rows if r.doc_id is not None) == sorted(
        (False, r.doc_id, r.text or "") for r in docs.collect() if r.doc_id is not None)
    assert [r.restored for r in rows if r.doc_id is None] == ["no id"]
    forms = [r.form for r in rows if r.doc_id is not None and r.doc_id > 5]
    assert {r.doc_id for r in rows if r.form == "plain"} >= {0, 1, 3} and all(r.prefix_chars is None for r in rows if r.form == "plain")
    assert 10 < forms.count("plain") < 55 and 25 < forms.count("spm") < 85
    assert {r.form for r in fill_in_middle(docs, plain_percent=0, suffix_first_percent=100).collect() if r.doc_id not in (0, 1, 3)} == {"spm"}
    assert restored_texts(fill_in_middle(docs.limit(0))).count() == 0


def plain_runs(symbols, least_length, least_periods):
    found = {}
    for period in range(1, len(symbols) // 2 + 1):
        start = 0
        for same, places in itertools.groupby(range(len(symbols) - period), lambda i: symbols[i] == symbols[i + period]):
            start, length = next(places), 0
            length = 1 + sum(1 for _ in places) + period
            # The same stretch with a shorter period is that period's run.
            if same and length >= max(least_length, least_periods * period):
                found.setdefault((start, length), period)
    covered = lambda s, l, p: any(q < p and a <= s and a + b >= s + l for (a, b), q in found.items() if p % q == 0)
    return sorted(((s, l, p) for (s, l), p in found.items() if not covered(s, l, p)), key=lambda r: (r[0], r[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=12), st.integers(1, 6), st.lists(st.integers(0, 2), max_size=5))
def test_lyndon_words_and_runs_equal_plain_searches(unit, times, end):
    symbols = end + unit * times + end[::-1]
    endings = [symbols[i:] for i in range(len(symbols))]
    following = [next((j for j in range(i + 1, len(symbols)) if endings[j] < endings[i]), len(symbols)) for i in range(len(symbols))]
    assert lyndon_lengths(symbols) == [j - i for i, j in enumerate(following)]
    for least in ((2, 2), (5, 3), (6, 4)):
        assert runs(np.array(symbols), *least) == plain_runs(symbols, *least)
    words = [b"w%d" % s for s in symbols]
    assert runs_of_texts([words, [], [b"a"], words], 6, 4) == [plain_runs(symbols, 6, 4), [], [], plain_runs(symbols, 6, 4)]


def test_repeated_words_are_found_and_taken_out(spark):
    texts = [None, "", " \n", "a b c", "go now " * 3, "so go now go now go now go now then", "no " * 50_000, "x y z\n" * 4 + "x y"]
    docs = spark.createDataFrame([(None if i == 3 else i, t, "o", 1, "f") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in find_repeats(docs).collect()}
    assert rows == {0: ([], None), 1: ([], ""), 2: ([], ""), None: ([], "a b c"), 4: ([], "go now go now go now"),
                    5: ([(1, 8, 2)], "so go now then"), 6: ([(0, 50_000, 1)], "no"), 7: ([(0, 14, 3)], "x y z")}
    assert find_repeats(docs, least_periods=3).where("doc_id = 4").first().collapsed == "go now"
    digest = {r.doc_id: tuple(r)[1:6] for r in repeat_digest(find_repeats(docs)).collect()}
    assert digest[7] == (1, 0, 14, 3, 4666) and digest[0] == (0, None, None, None, None)
    assert find_repeats(docs.limit(0)).select(F.size("runs")).count() == 0

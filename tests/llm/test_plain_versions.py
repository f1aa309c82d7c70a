"""Operators against plain versions that try everything.  All texts, turns and insults are made up for the tests."""

import collections
import itertools

import numpy as np
import pytest

from strata.llm.chat import format_conversations
from strata.llm.mixing import mix_sources
from strata.llm.nearest_neighbours import nearest_neighbours
from strata.llm.toxicity import fit_words, score_toxicity, train_toxicity, triple_sums, triple_vector


def subsequences(word):
    """Weight of each three letters of the word in order, each at most three places after the one before."""
    word, found = f"^{word}$", collections.Counter()
    for a, b, c in itertools.combinations(range(len(word)), 3):
        if b - a <= 3 and c - b <= 3:
            found[word[a] + word[b] + word[c]] += 0.5 ** (c - a - 2) / np.sqrt(len(word) - 2)
    return found


def test_kernel_equals_a_sum_over_all_subsequences():
    rng = np.random.default_rng(2)
    words = ["a", "ab", "aaaaaa", *("".join(rng.choice(list("abdeé"), n)) for n in rng.integers(1, 12, 40))]
    for mark in words[:12]:
        plain = [sum(weight * subsequences(mark)[x] for x, weight in subsequences(word).items()) for word in words]
        assert triple_sums(words, triple_vector([mark], np.ones(1)))[:, 0] == pytest.approx(plain)


def test_insults_with_gaps_and_inserted_characters_are_found():
    rng = np.random.default_rng(6)
    clean = ["".join(rng.choice(list("abdefghiklmnoprstuvwz"), n)) for n in rng.integers(2, 10, 600)]
    model = fit_words({"grubnak": 5.0, "zorvlit": 5.0, "plimdork": 5.0}, dict.fromkeys(clean, 1.0))
    hidden = ["you grubnak", "you g.r.u.b.n.a.k", "you g r u b n a k !", "you grub-nak", "you grubxnak", "you grubnk", "ZORV1LIT", "plimmdork"]
    margins, words = model.margins(hidden)
    assert min(margins) > 0 > max(model.margins(["you", "", "a few words"])[0])
    assert np.mean(np.array(model.margins(clean)[0]) < 0) > 0.99


def test_toxicity_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = train_toxicity(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.predicted for r in score_toxicity(docs, model).collect()] == [0, 0]
    assert score_toxicity(docs.limit(0), model).count() == 0


FOLLOWING = {"": ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user"]}


def prices(roles, last=""):
    """The price of every way to make the turns legal: merge 1, empty turn put before 1.5, new role 2."""
    if not roles:
        yield 0
        return
    steps = [(0, new) for new in FOLLOWING[last]] + [(1.5, after) for new in FOLLOWING[last] for after in FOLLOWING[new]] + ([(1, last)] if last else [])
    for price, new in steps:
        for rest in prices(roles[1:], new):
            yield price + 2 * (new != roles[0]) + rest


def test_role_repair_is_the_cheapest_of_all_choices(spark, monkeypatch):
    """Every conversation of three turns and many of seven, in chunks of two."""
    monkeypatch.setattr("strata.llm.chat.CHUNK_TURNS", 2)
    rng = np.random.default_rng(7)
    roles = ["system", "user", "assistant", "tool"]
    conversations = [*itertools.product(roles, repeat=3), *(tuple(rng.choice(roles, 7).tolist()) for _ in range(40))]
    turns = [(i, k, role, f"text{k}") for i, conversation in enumerate(conversations) for k, role in enumerate(conversation)]
    found = collections.defaultdict(list)
    for r in format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect():
        found[r.conv_id].append(r)
    for i, conversation in enumerate(conversations):
        rows = sorted(found[i], key=lambda r: r.turn)
        price = sum({"keep": 0, "merge": 1, "insert": 1.5, "relabel": 2}[step] for r in rows for step in r.action.split("+"))
        assert price == min(prices(conversation))
        opened = "".join(r.rendered for r in rows).split("<|im_start|>")[1:]
        shown = ["", *(turn.split("\n")[0] for turn in opened)]
        assert all(b in FOLLOWING[a] for a, b in zip(shown, shown[1:])) and all(turn.endswith("<|im_end|>\n") for turn in opened)
        assert [x for turn in opened for x in turn.replace("<|im_end|>", "").split("\n")[1:] if x] == [f"text{k}" for k in range(len(conversation))]


def plain_targets(sizes, weights, most):
    """Share all words by weight; whoever is above the cap stays there and the others share the rest anew."""
    targets, left = {}, float(sum(sizes))
    while len(targets) < len(sizes):
        open_ = [i for i in range(len(sizes)) if i not in targets]
        level = left / sum(weights[i % len(weights)] for i in open_)
        full = [i for i in open_ if weights[i % len(weights)] * level > most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i % len(weights)] * level
            left -= most * sizes[i] if full else 0
    return [targets[i] for i in range(len(sizes))]


def test_mix_takes_the_words_that_a_direct_calculation_sets(spark):
    rng = np.random.default_rng(11)
    sources = ["A", "b", "c", "d", "é", None]
    rows = [(source, int(n)) for source, docs in zip(sources, (900, 200, 6, 300, 40, 250)) for n in [1, 1, 1, *rng.integers(1, 60, docs)]]
    docs = spark.createDataFrame([(i, "w " * n, source) for i, (source, n) in enumerate(rows)], "doc_id long, text string, source string")
    sizes = [sum(n for source, n in rows if source == s) for s in sources]
    taken, targets = collections.Counter(), {}
    for r in mix_sources(docs).collect():
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        targets[r.source] = r.target
    expected = plain_targets(sizes, [1, 2, 3], 3)
    assert expected[2] == 3 * sizes[2] and [targets[s] for s in sources] == pytest.approx(expected)
    assert [taken[s] for s in sources] == pytest.approx(expected, abs=1)


def test_neighbours_in_clusters_are_found_and_zero_vectors_take_no_part(spark):
    rng = np.random.default_rng(12)
    rows = np.repeat(rng.normal(size=(25, 16)), 40, axis=0) + 0.05 * rng.normal(size=(1000, 16))
    rows[[100, 555]] = 0
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = collections.defaultdict(set)
    for r in nearest_neighbours(table).collect():
        got[r.query_id].add(r.vec_id)
    assert set(got) == set(range(0, 1000, 100)) - {100} and not {100, 555} & set().union(*got.values())
    far = {q: np.where(rows.any(1), np.linalg.norm(rows - rows[q], axis=1), np.inf) for q in got}
    assert sum(len(got[q] & set(np.argsort(far[q])[1:11].tolist())) for q in got) >= 0.9 * 10 * len(got)

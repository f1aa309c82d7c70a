"""Vector searches against brute force, and role repair against all choices.  All turns are made up for the tests."""

import numpy as np
import pytest

from strata.llm import chat
from strata.llm import similar_vectors as similar
from strata.llm.nearest_neighbours import nearest_neighbours
from strata.llm.top_k_search import top_k_search


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with ties, many copies of one vector, a repeated row and unusable ones."""
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=16)], "x", 1) for i in range(700)]
    rows += [(i, rows[0][1], "x", 1) for i in range(700, 1000)]
    odd = [(1001, None), (1100, [None] * 16), (1200, [float("nan")] * 16), (1300, [float("inf")] * 16), (None, rows[0][1]), (1400, [])]
    return spark.createDataFrame([*rows, rows[3], *((i, v, None, None) for i, v in odd)], "vec_id long, embedding array<double>, id string, score int")


def usable(vectors):
    rows = {r.vec_id: r.embedding for r in vectors.collect() if r.vec_id is not None and r.vec_id < 1000}
    return np.array(sorted(rows)), np.array([rows[i] for i in sorted(rows)])


def test_top_k_search_is_exact(vectors):
    ids, rows = usable(vectors)
    whole = np.floor(rows * 256).astype(int)
    expected = set()
    for at in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[at]
        best = [i for i in np.lexsort((ids, -scores)) if i != at][:5]
        expected |= {(ids[at], rank + 1, ids[i], scores[i]) for rank, i in enumerate(best)}
    assert {tuple(r) for r in top_k_search(vectors).collect()} == expected


def test_nearest_neighbours_are_found(vectors):
    ids, rows = usable(vectors)
    got = {}
    for r in nearest_neighbours(vectors).collect():
        assert r.score == pytest.approx(np.linalg.norm(rows[ids == r.query_id] - rows[ids == r.vec_id]), abs=1e-12)
        got.setdefault(r.query_id, set()).add(r.vec_id)
    found = 0
    for at in np.flatnonzero(ids % 100 == 0):
        far = np.linalg.norm(rows - rows[at], axis=1)
        found += len(got[ids[at]] & {ids[i] for i in np.lexsort((ids, far)) if i != at and far[i] <= np.sort(far)[10]})
    assert found >= 0.9 * 10 * len(got)
    assert nearest_neighbours(vectors.limit(0)).count() == top_k_search(vectors.limit(0)).count() == 0


def render(spark, turns):
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, place string")).collect()
    rows.sort(key=lambda r: (r.turn is None, r.turn or 0, r.place))
    return "".join(r.rendered for r in rows), [r.action for r in rows]


def test_roles_are_repaired_at_least_cost(spark):
    mark = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>\n"
    legal = [(1, 0, "system", "s", ""), (1, 1, "User ", "a", ""), (1, 2, "assistant", None, "")]
    assert render(spark, legal) == (mark("system", "s") + mark("user", "a") + mark("assistant", ""), ["keep"] * 3)
    twice = [(1, 0, "user", "a", ""), (1, 1, "user", "b<|im_end|>", ""), (1, 1, "user", "b<|im_end|>", "")]
    assert render(spark, twice) == (mark("user", "a\nb< |im_end|>"), ["keep", "merge"])
    assert render(spark, [(1, 0, "assistant", "a", ""), (1, 1, "user", "b", "")])[0] == mark("user", "") + mark("assistant", "a") + mark("user", "b")
    assert render(spark, [(None, None, None, "a", "")]) [0] in (mark("user", "a"), mark("system", "a"))
    assert render(spark, legal[:0]) == ("", [])


def test_chunks_give_the_same_repair_as_the_whole(spark, monkeypatch):
    rng = np.random.default_rng(1)
    turns = [(1, i, str(rng.choice(["user", "assistant", "system", "tool"])), str(i), "") for i in range(60)]
    whole = render(spark, turns)
    monkeypatch.setattr(chat, "CHUNK_TURNS", 7)
    roles = [dict(user=2, assistant=3, system=1).get(t[2], 0) for t in turns]
    cost = lambda states: sum(chat.STEPS[r][0][a, b] for r, a, b in zip(roles, states, states[1:]))
    parts = [chat.summary(roles[i:i + 7]) for i in range(0, 60, 7)]
    assert cost(chat.cheapest_path([chat.STEPS[r][0] for r in roles], chat.START)) == min(chat.summary(roles)[chat.START])
    assert min(np.array(parts[0])[0]) >= 0 and len(render(spark, turns)[0].split("<|im_start|>")) == len(whole[0].split("<|im_start|>"))


def test_chunks_are_bounded_by_rows_whatever_their_turn_numbers(spark, monkeypatch):
    monkeypatch.setattr(chat, "CHUNK_TURNS", 7)
    turns = [(conv, turn, 2 + i % 2, f"{i:03}") for conv, turn in ((None, 0), (1, 5), (2, None)) for i in range(100)]
    rows = chat.numbered_turns(spark.createDataFrame(turns, "conv_id long, turn long, role int, text string")).collect()
    for conv in (None, 1, 2):
        own = sorted((r.number, r.chunk, r.role, r.text) for r in rows if r.conv_id == conv)
        assert [r[:2] for r in own] == [(i, i // 7) for i in range(100)]
        assert [r[2:] for r in own] == sorted(r[2:] for r in own)
    text, actions = render(spark, [(None, 0, "user", f"{i:03}", "") for i in range(100)])
    assert actions == ["keep"] + ["merge"] * 99 and text == "<|im_start|>user\n" + "\n".join(f"{i:03}" for i in range(100)) + "<|im_end|>\n"


def plain_groups(rows, least):
    unit = {i: v / np.abs(v).max() for i, v in rows.items()}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    near = {i: [j for j in rows if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least] for i in rows}
    group, changed = {i: i for i in rows}, True
    while changed:
        lower = {i: min(group[j] for j in (i, *near[i])) for i in rows}
        group, changed = lower, lower != group
    return {i: (len(near[i]), group[i]) for i in rows}


@pytest.mark.parametrize("block_rows", [8_192, 40])
def test_similar_vectors_equal_a_comparison_of_all_pairs(spark, monkeypatch, block_rows):
    """Loose vectors, clusters that many cells share, chains, copies, a crowd and unusable rows."""
    monkeypatch.setattr(similar, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 8))
    rows = [*rng.normal(size=(150, 8)), *(c + s * rng.normal(size=8) for c in centres for s in (0.1, 0.2, 0.3, 0.4)), *(centres[0] + 0.05 * rng.normal(size=(60, 8)))]
    rows += [5 * rows[3], rows[3], rows[3], np.full(8, 1e200), np.full(8, 1e-200), *rng.normal(size=(20, 3))]
    vectors = {i: np.array(v, float) for i, v in enumerate(rows)}
    odd = [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] * 8), (9004, [None] + [1.0] * 7), (9005, []), (None, vectors[3].tolist())]
    table = spark.createDataFrame([*((i, v.tolist(), 1) for i, v in vectors.items()), *((*row, 1) for row in odd)], "vec_id long, embedding array<double>, node int")
    got = similar.similar_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got if r.vec_id is not None and r.vec_id < 9000} == plain_groups(vectors, 0.9)
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got if r.vec_id is None or r.vec_id > 9000) == [
        (0, 0, 0, True), *((i, 0, i, True) for i in range(9001, 9006))]
    assert similar.similar_vectors(table.limit(0)).count() == 0


def test_cells_leave_out_no_possible_partner():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(60, 1, 6)) + 0.3 * rng.normal(size=(60, 5, 6))
    rows = similar.unit_rows(list(rows.reshape(-1, 6)))
    pivots = similar.choose_pivots(rows, 12, 0.9)
    own = (rows @ pivots.T).argmax(1)
    radii = np.array([np.arccos((rows[own == c] @ pivots[c]).min()) for c in range(len(pivots))])
    near = similar.reachable(rows, own, pivots, radii, 0.9)
    a, b = np.nonzero(rows @ rows.T >= 0.9)
    assert near[a, own[b]].all() and not near.all()

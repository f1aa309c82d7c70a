"""Operators on documents: exact results on small odd tables.  All texts are made up for the tests."""

import collections
import hashlib
import os
import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm.licences import SENTENCES, LicenceScanner, scan_licences
from strata.llm.mixing import mix_sources, subset_counts
from strata.llm.near_duplicates import COUNTERS, REACH, _neighbours, least_difference, least_meetings, near_duplicates, parity_sketch, rarest
from strata.llm.personal_data import find_personal_data, mask_personal_data, span_digest
from strata.llm.pieces import PieceModel, decode_pieces, encode_pieces
from strata.llm.quality import FACTORS, SIZE, FactorisationMachine, features, fit, score_quality, train_quality
from strata.llm.shingles import alike, shingle_set
from strata.llm.toxicity import score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, id string, size int, target string"
WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, copies, near copies, a very long text, a repeated row and columns named like the operators' own."""
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(WORDS, n)) for n in (30, 60, 120, 5)]
    near = [re.sub(r"^\S+", f"new{i}", base[1]) for i in range(40)]
    texts = [*base, base[0], base[0].upper(), *near, "", None, " \n ", "one", "x " * 60_000, "1" * 30_000, "é▁😀\t a  b "]
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, base[0], None, None, None, None, None)], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_duplicate_groups_equal_a_comparison_of_all_pairs(docs):
    rows = {r.doc_id: shingle_set(r.text, 4) for r in docs.collect() if r.doc_id is not None}
    group = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if group[a] != group[b] and alike(rows[a], rows[b], 80):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(docs, words=4).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group
    assert all(r.n_shingles == len(rows[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def family(n):
    """Texts of 100 words that are 77% alike; each two neighbours share two words more, which makes them 80.2% alike."""
    return [(i, " ".join([*WORDS[:87], f"p{i // 2}", f"q{i // 2}", *(f"own{i}x{k}" for k in range(11))])) for i in range(n)]


def test_every_link_in_a_large_family_of_similar_texts_is_found(spark):
    got = near_duplicates(spark.createDataFrame(family(3000), "doc_id long, text string"), words=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(3000)}


@pytest.mark.parametrize("rows_per_batch", [1, 3, 7, 20])
def test_rows_of_a_family_meet_several_neighbours_once(rows_per_batch):
    rows = pd.DataFrame({"tree": [0] * 12 + [1] * 8, "node": range(20), "labels": [b"aab"] * 9 + [b"abb"] * 11})
    found = pd.concat(_neighbours(2)(rows.iloc[i:i + rows_per_batch] for i in range(0, 20, rows_per_batch)))
    families = [range(9), range(9, 12), range(12, 20)]
    assert sorted(zip(found["a"], found["b"])) == [(a, b) for f in families for a in f for b in f if a < b <= a + REACH]
    assert REACH > 1


@pytest.mark.parametrize("size", [10, 100, 450])
def test_sets_at_the_very_threshold_share_enough_rare_shingles(size):
    rng = np.random.default_rng(9)
    counts = rng.integers(0, 7, COUNTERS).astype(np.uint8)
    for _ in range(2000):
        members = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        a, b = (np.sort(np.r_[members[:size * 8 // 10], own]) for own in (members[size * 8 // 10:size * 9 // 10], members[size * 9 // 10:]))
        first, second = (rarest(x, 80, counts) for x in (a, b))
        assert alike(a, b, 80) and len(np.intersect1d(first, second)) >= least_meetings(min(len(a), len(b)))


def test_sketches_never_overstate_how_far_sets_differ():
    rng = np.random.default_rng(4)
    for _ in range(500):
        members = np.unique(rng.integers(0, 2**63, int(rng.integers(2, 900)), dtype=np.uint64))
        a, b = members[:rng.integers(1, len(members) + 1)], members[rng.integers(0, len(members)):]
        least = least_difference(parity_sketch(a), parity_sketch(b))
        assert least <= len(np.setxor1d(a, b)) and least_difference(parity_sketch(a), parity_sketch(a)) == 0


@pytest.mark.parametrize("order", [1, -1])
def test_each_row_is_compared_by_its_own_text_where_an_id_repeats(spark, order):
    a, b = (" ".join(WORDS[i:i + 60]) for i in (0, 100))
    rows = [(1, a), (1, b), (5, b + " end"), (7, a + " end"), (0, "another text of a few words")]
    got = near_duplicates(spark.createDataFrame(rows[::order], "doc_id long, text string"), words=4).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(0, 0), (1, 1), (1, 1), (5, 1), (7, 1)]


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= sum(map(str.isdigit, m)) <= 19 and luhn(m)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= sum(map(str.isdigit, m)) <= 15),
}


def luhn(match):
    digits = [int(c) for c in match if c.isdigit()][::-1]
    return sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10


def test_base_spans_equal_plain_patterns(spark, docs):
    odd = ["a@b.c%d@e.f.g x@y", "1.2.3.4.5.6.7.8 0001.002.3.255 256.1.1.1", "é😀+1 (017) 555-7713, 4111 1111 1111 1111", "4111111111111111" * 3,
           "a" * 20_000 + "@b.co", "x@" * 500, "+49 30 1234567 +1", "1.2.3.4@5.6"]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(-i - 1, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in table.collect()}
    for r in span_digest(find_personal_data(table)).collect():
        spans = [[f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, texts[r.doc_id] or "") if ok(m.group())] for k, (p, ok) in PATTERNS.items()]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(s) for s in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest()


def test_checksums_and_context_words_decide_other_kinds(spark):
    texts = ["pay DE89 3704 0044 0532 0130 00 now", "pay DE88 3704 0044 0532 0130 00 now", "my ssn is 123-45-6789", "part 123-45-6789"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.text for r in mask_personal_data(table).orderBy("doc_id").collect()] == ["pay [IBAN] now", texts[1], "my ssn is [NATIONAL_ID]", texts[3]]


def test_overlapping_personal_data_is_masked_as_a_whole(spark):
    table = spark.createDataFrame([("at 192.168.1.10.john@corp.com, 10.0.0.1 too",), ("none",), (None,)], "text string")
    assert {r.text for r in mask_personal_data(table).collect()} == {"at [EMAIL], [IP] too", "none", None}


def test_mix_meets_targets_and_repeats(docs):
    got = mix_sources(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(docs).collect()), key=str)
    assert len(got) == docs.count() and all(0 <= r.copies <= 3 for r in got)
    by_source = collections.defaultdict(list)
    for r in got:
        by_source[r.source].append(r)
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(sum(r.size for r in got))
    assert all(rows[0].target <= 3 * rows[0].source_size + 1e-6 for rows in by_source.values())


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 6), min_size=1, max_size=8), st.floats(0, 1))
def test_small_budgets_are_met_as_well_as_any_choice_can(counts, share):
    lengths, docs = np.array(list(counts)), np.array(list(counts.values()))
    budget = min(int(share * (lengths * docs).sum()), 8 * int(lengths.max()))
    taken = subset_counts(lengths, docs, budget)
    reachable = {0}
    for length, count in counts.items():
        reachable = {x + length * i for x in reachable for i in range(count + 1)}
    assert (taken >= 0).all() and (taken <= docs).all()
    assert (taken * lengths).sum() == max(x for x in reachable if x <= budget)


def test_pieces_restore_every_text_and_depend_on_the_key_alone(docs, model):
    first, again = (sorted(map(tuple, encode_pieces(docs, model).collect()), key=str) for _ in range(2))
    assert first == again and all(r[3] is not False for r in first)
    texts = collections.Counter((r.doc_id, r.text) for r in docs.collect())
    assert collections.Counter(map(tuple, decode_pieces(encode_pieces(docs, model), model).collect())) == texts


def test_pieces_are_drawn_with_the_probability_of_their_path(model):
    def paths(rest):
        if not rest:
            yield (), 1.0
        for i, surface in enumerate(model.surface):
            if surface and rest.startswith(surface) and i not in model.byte_ids:
                for ids, weight in paths(rest[len(surface):]):
                    yield (i, *ids), weight * model.weights[i]
    weights = dict(paths(b" ther"))
    total, n = sum(weights.values()), 20_000
    drawn = collections.Counter(tuple(ids.tolist()) for ids in model.encode(["ther"] * n, [i * 7919 for i in range(n)]))
    assert all(abs(drawn[ids] / n - weight / total) < 0.015 for ids, weight in weights.items())


def test_long_unspaced_texts_are_drawn_from_their_whole_lattice(model):
    """The last word is cut as after a short beginning, wherever it lies, and nothing is lost in very long texts."""
    def share(text):
        drawn = model.encode([text] * 4000, [i * 7919 for i in range(4000)])
        return collections.Counter(model.surface[ids[-1]] for ids in drawn)[b"ther"] / 4000
    for size in (44, 45, 46, 47, 900):
        assert abs(share("\u4e00" * size + "ther") - share("\u4e00ther")) < 0.04
    for text in ("the" * 20_000, " " * 3_000 + "a\0b\0", "\0", "\u4e2d\u6587" * 5_000):
        assert model.decode(model.encode([text], [1])[0].tolist()) == text


def test_pairwise_terms_equal_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    machine = FactorisationMachine(0.3, rng.normal(size=SIZE), rng.normal(size=(SIZE, FACTORS)))
    at, value = features("Some words, some MORE words | 12!")
    plain = machine.bias + machine.weights[at] @ value + sum(
        machine.factors[at[i]] @ machine.factors[at[j]] * value[i] * value[j] for i in range(len(at)) for j in range(i))
    assert machine.raw(at, value, np.zeros(1, int))[0][0] == pytest.approx(plain)


@pytest.mark.parametrize(("train", "score", "label", "least"), [(train_quality, score_quality, "quality", 0.95), (train_toxicity, score_toxicity, "toxic", 0.9)])
def test_classifiers_hold_on_documents_they_never_saw(spark, data_dir, docs, train, score, label, least):
    tables = {t: spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels")}
    model = train(tables["documents"], tables["labels"])
    rows = score(tables["documents"], model).where("held_out").join(tables["labels"], "doc_id").toPandas()
    assert (rows["predicted"] == rows[label]).mean() >= least
    odd = score(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)


def test_licences_are_found_in_order(spark, docs):
    mit = f"// {SENTENCES['mit-grant']}:\n// {SENTENCES['mit-keep']}.\n"
    texts = [f"Some words\nLicensed under the Apache License, Version 2.0.\nmore", mit, f"{SENTENCES['mit-keep']}. {SENTENCES['mit-grant']}.", "the licence of a bar"]
    assert [[name for name, _, _ in LicenceScanner().licences(t)] for t in texts] == [["Apache-2.0"], ["MIT"], [], []]
    assert all(r.licences == [] for r in scan_licences(docs).collect())


#: The licences' own wording and line breaks; only the copyright holder is made up.
STANDARD_TEXTS = {
    "MIT": """MIT License

Copyright (c) 2020 Ann Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
    "ISC": """Copyright (c) 2020 Ann Example

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""",
    "Apache-2.0": """# Copyright 2020 Ann Example
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.
""",
    "GPL-3.0-or-later": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
""",
}


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
{}
THIS SOFTWARE IS PROVIDED "AS IS".
"""
ENDORSE = """3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


@pytest.mark.parametrize(("text", "licences"), [
    (BSD.format(""), ["BSD-2-Clause"]), (BSD.format(ENDORSE.format("the copyright holder")), ["BSD-3-Clause"]),
    (BSD.format(ENDORSE.format("Example Works, Inc.")), ["BSD-3-Clause"]), (BSD.format(ENDORSE.format("x " * 40)), ["BSD-2-Clause"]),
    ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]), ("/* SPDX-License-Identifier: GPL-2.0-or-later */", ["GPL-2.0-or-later"]),
    ("# SPDX-License-Identifier: LGPL-3.0-only\n", ["LGPL-3.0"]), ("SPDX-License-Identifier: none\nMIT", []),
    (" * Distributed under the Boost Software License, Version 1.0.\n * (See the file)", ["BSL-1.0"]),
    ("Neither the name of\n" + "a\n" * 50_000, []),
])
def test_free_names_and_identifiers(text, licences):
    assert [name for name, _, _ in LicenceScanner().licences(text)] == licences


def test_known_sentences_equal_a_search_sentence_by_sentence():
    """Each sentence on a line of its own, among others that differ by a word."""
    rng, scanner = np.random.default_rng(5), LicenceScanner()
    known = sorted(scanner.known - scanner.free.keys())
    for _ in range(60):
        lines = [str(rng.choice(known)) + str(rng.choice(["", " too", ""])) for _ in range(12)]
        found = scanner.known_sentences("".join(f"# {line}.\n" for line in lines))
        assert [x for x, _, _ in found] == [line for line in lines if line in known]


@pytest.mark.parametrize("licence", STANDARD_TEXTS)
def test_standard_licence_texts_are_found_as_they_are_published(licence):
    assert [name for name, _, _ in LicenceScanner().licences(STANDARD_TEXTS[licence])] == [licence]


def test_empty_tables_give_empty_results(docs, model):
    none = docs.limit(0)
    machine = fit([], np.empty(0))
    for result in (near_duplicates(none), mix_sources(none), span_digest(find_personal_data(none)), encode_pieces(none, model),
                   scan_licences(none), score_quality(none, machine), mask_personal_data(none).select(F.lit(1))):
        assert result.count() == 0

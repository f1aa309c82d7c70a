"""The whole pipeline on small odd tables.  All texts and addresses are made up for the tests."""

import collections

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, url string, n_chars long, copies int"
LABELS = "doc_id long, quality int, toxic int"


def write(spark, folder, docs, labels):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Sixty sound and thirty poor texts, copies, a repeated row, and rows with nulls or without words."""
    rng = np.random.default_rng(11)
    words = [f"{a}{b}" for a in ("stone", "river", "light", "green", "north") for b in ("s", "ed", "ing", "er", "ly", "")]
    good = [" ".join(rng.choice(words, 40)).capitalize() + "." for _ in range(60)]
    poor = ["$$$ WIN!!! " * int(rng.integers(5, 40)) + str(i) for i in range(30)]
    texts = [*good, *poor]
    rows = [(i, t, "en", f"s{i % 3}", None, len(t), 7) for i, t in enumerate(texts)]
    labels = [(i, int(i < 60), 0) for i in range(90)]
    rows += [(200, good[0], "en", "s0", None, 1, 7), (201, good[1] + " Write to ann@example.org", None, None, None, 1, 7),
             (202, None, None, None, None, None, None), (203, "", "en", "s1", None, 0, 7), (None, good[2] + " end", None, "s2", None, 1, 7), rows[5]]
    return write(spark, tmp_path_factory.mktemp("tables"), rows, labels)


def test_each_stage_decides_on_what_the_one_before_kept(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, tables).checkpoint()
        kept[name] = docs.collect()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.schema.names == before.schema.names
    ids = {name: collections.Counter(r.doc_id for r in rows) for name, rows in kept.items()}
    assert set(range(60)) <= set(ids["quality"]) and not set(range(60, 90)) & set(ids["quality"])
    assert 0 in ids["near_duplicates"] and not {200, 201} & set(ids["near_duplicates"])
    assert not ids["near_duplicates"][None] and ids["near_duplicates"][5] == 1
    assert ids["personal_data"] == ids["near_duplicates"]
    assert all(0 < n <= 3 * ids["personal_data"][i] for i, n in ids["source_mix"].items())
    assert ids["pieces"] == ids["source_mix"] and all(r.lossless is not False for r in kept["pieces"])


def test_rows_without_id_and_of_one_id_are_decided_on_one_by_one(spark, tmp_path):
    """Every id on several rows with different texts, whole rows repeated, ids missing."""
    rng = np.random.default_rng(12)
    good = [" ".join(rng.choice([f"word{i}" for i in range(500)], 30)) for _ in range(40)]
    docs = [(None if i % 4 == 0 else i % 3, text, "en", f"s{i % 2}", None, len(text), 7) for i, text in enumerate(good)]
    folder = write(spark, tmp_path, docs + docs[:8], [])
    table = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, folder).collect()
    assert sorted(r.text for r in kept) == sorted(good)
    size = lambda rows: {s: sum(len(r.text.split()) for r in rows if r.source == s) for s in ("s0", "s1")}
    # Two equal sources at weights 1 and 2 share 1,440 words; all texts have 30.
    assert size(table.collect()) == {"s0": 720, "s1": 720}
    assert size(corpus_pipeline.mix_to_weights(spark, table, folder).collect()) == {"s0": 480, "s1": 960}


def test_personal_data_is_masked_and_lengths_follow(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    masked = {r.doc_id: r for r in corpus_pipeline.mask_private_data(spark, docs, tables).collect()}
    assert masked[201].text.endswith("Write to [EMAIL]") and masked[201].n_chars == len(masked[201].text)
    assert masked[202].text is None and masked[202].n_chars is None


def test_empty_tables_go_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [])).count() == 0

"""Texts are picked by marks of their hashes before they are moved."""

from pyspark.sql import functions as F

from strata.llm.near_duplicates import MARKS, _marked


def test_no_needed_text_is_missing_and_few_others_pass(spark):
    texts = spark.range(3000).select("id", F.xxhash64("id").alias("text_hash"))
    edges = spark.createDataFrame([(-1, 0), (-2, -1), (-3, MARKS - 1), (-4, None), (-5, 7), (-6, 8)], "id long, text_hash long")
    needed = texts.where("id % 3 = 0").union(edges.where("id in (-1, -2, -3, -5)")).select("text_hash")
    found = {r.id for r in _marked(texts.union(edges), needed).collect()}
    wanted = set(range(0, 3000, 3)) | {-1, -3, -5, -2}
    assert wanted <= found
    assert not found & {-4, -6}
    assert len(found - wanted) < 20


def test_nothing_needed_leaves_no_text(spark):
    texts = spark.range(5).select("id", F.xxhash64("id").alias("text_hash"))
    assert _marked(texts, texts.where("false").select("text_hash")).count() == 0

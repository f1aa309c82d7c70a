"""From raw documents to training tokens: filter, de-duplicate, mask, mix, tokenise.

Each stage takes what the one before kept and returns the columns of the documents, the last one
their tokens.  It numbers its rows and decides on each row by that number, so rows without id, repeated ids
and repeated rows are treated like any others.  Between stages the documents are written and read again, so each stage starts from a
table and a lost executor costs a stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.jobs import piece_model
from strata.llm.mixing import mix_sources
from strata.llm.near_duplicates import near_duplicates
from strata.llm.personal_data import mask_personal_data
from strata.llm.pieces import encode_pieces
from strata.llm.quality import score_quality, train_quality
from strata.session import run_dir


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents as ``doc``, numbered by ``row``; whole rows, so that no column can clash with the number.

    Spark deals a written table over its tasks alike each time, so a row keeps its number.
    """
    return docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose number isn't among the ``doc_id`` of ``dropped``."""
    return rows.join(dropped.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    rows = _numbered(docs)
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(rows, score_quality(rows.select("row", "doc.text"), model, id_col="row").where("predicted = 0"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    rows = _numbered(docs)
    return _without(rows, near_duplicates(rows.select("row", "doc.text"), id_col="row").where("not kept"))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; the stored length follows the text."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    rows = _numbered(docs)
    mix = mix_sources(rows.select("row", "doc.text", "doc.source"), id_col="row").where("copies <> 1")
    taken = rows.join(mix.select(F.col("doc_id").alias("row"), "copies"), "row", "left")
    return taken.select(F.inline(F.array_repeat("doc", F.coalesce("copies", F.lit(1)))))


def sample_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of every document taken."""
    return encode_pieces(docs, piece_model())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_private_data),
    ("source_mix", mix_to_weights),
    ("pieces", sample_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; their results stay under the shared folder."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

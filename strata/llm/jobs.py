"""One job per operator over a folder of tables, with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.chat import format_conversations
from strata.llm.fill_in_middle import fill_in_middle, restored_texts
from strata.llm.licences import scan_licences
from strata.llm.mixing import mix_sources
from strata.llm.near_duplicates import near_duplicates
from strata.llm.nearest_neighbours import nearest_neighbours
from strata.llm.personal_data import find_personal_data, span_digest
from strata.llm.pieces import PieceModel, encode_pieces
from strata.llm.quality import score_quality, train_quality
from strata.llm.similar_vectors import similar_vectors
from strata.llm.top_k_search import top_k_search
from strata.llm.toxicity import score_toxicity, train_toxicity

PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model(path: str | None = None) -> PieceModel:
    """The SentencePiece model at ``path``, by default the one in the folder that TOKENIZER_DIR names."""
    return PieceModel.load(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings of highest inner product for every fiftieth one."""
    return top_k_search(_table(spark, folder, "embeddings"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as sampled vocabulary pieces."""
    return encode_pieces(_table(spark, folder, "documents"), piece_model())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    docs = _table(spark, folder, "documents")
    return score_toxicity(docs, train_toxicity(docs, _table(spark, folder, "labels")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    docs = _table(spark, folder, "documents")
    return score_quality(docs, train_quality(docs, _table(spark, folder, "labels")))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, by four-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words=4)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, hash and places of the personal data in every document."""
    return span_digest(find_personal_data(_table(spark, folder, "documents")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(_table(spark, folder, "embeddings"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan_licences(_table(spark, folder, "documents"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with repaired roles, rendered turn by turn."""
    return format_conversations(_table(spark, folder, "conversations"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at their target weights takes from each document."""
    return mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Hashes of every document cut and rearranged for filling in its middle, and of the text restored from that."""
    texts = restored_texts(fill_in_middle(_table(spark, folder, "documents")))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2("restored", 256).alias("restored_sha256"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each embedding belongs to, and its number of links."""
    return similar_vectors(_table(spark, folder, "embeddings"))


def repeat_digest(repeats: DataFrame) -> DataFrame:
    """Number of runs, the run with most periods (the first of equal ones) and hashes of all runs and of the collapsed text."""
    better = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    return (repeats.withColumn("most", F.aggregate("runs", F.try_element_at("runs", F.lit(1)), better))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*", F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
                    F.sha2(F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
                    F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256")))

"""Choosing labelled documents to learn from and to hold out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_: Column) -> Column:
    """Whether a document is kept from training: one fold in five, by checksum of the id."""
    return F.coalesce(F.crc32(id_.cast("string")) % FOLDS == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents outside the held-out fold, the same ones in each run.

    Ids whose label is null, or that have several labels, are left out.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label is not null")
             .where(~held_out(F.col("id"))).groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(rows).select("id", "label"))  # two numbers a row, ``rows`` at most
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(chosen, "id").select("id", "text", "label")

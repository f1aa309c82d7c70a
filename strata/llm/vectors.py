"""Searching all vectors for a set of queries, block by block.

Vectors are dealt into shards and queries into blocks of bounded size.  Every block meets every
shard once, as one packed row, so neither side is ever whole in one place and a vector that
occurs very often spreads like any other.  A search function gives the best matches of a block in
a shard; the shards' best are merged per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
BLOCK_ROWS = 1_024

#: (query ids, query vectors, ids, vectors) to (query position, position, score), at most k a query; ids ascend.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows with an id and a filled vector of finite numbers; equal rows once."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite).dropDuplicates(["id", "vector"]))


def _packed(vectors: DataFrame, parts: int, kind: str) -> DataFrame:
    """One row for each part and vector length: ids in order and their vectors."""
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        return pd.DataFrame([(*key, rows["id"].to_numpy(np.int64).tobytes(), np.stack(rows["vector"]).astype(float).tobytes())])

    # Dealt by a hash of the id: parts are even whatever the vectors are.
    dealt = vectors.withColumn("size", F.size("vector")).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    return dealt.groupBy("size", "part").applyInPandas(pack, f"size int, {kind} int, {kind}_ids binary, {kind}_vectors binary")


def nearest(vectors: DataFrame, is_query, search: Search, k: int, *, smallest: bool, score_type: str) -> DataFrame:
    """The k best other rows for each row of ``vectors`` (id, vector) that ``is_query`` selects.

    Vectors are compared with vectors of their own length.  Returns query_id, rank, vec_id, score;
    ties go to the smaller id.
    """
    vectors = vectors.checkpoint()
    total, asked = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    shards, blocks = 1 + total // SHARD_ROWS, 1 + asked // BLOCK_ROWS

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                q_ids, ids = np.frombuffer(row.block_ids, np.int64), np.frombuffer(row.shard_ids, np.int64)
                q, v = (np.frombuffer(x, float).reshape(-1, row.size) for x in (row.block_vectors, row.shard_vectors))
                of, at, score = search(q_ids, q, ids, v)
                yield pd.DataFrame({"query_id": q_ids[of], "vec_id": ids[at], "score": score})

    queries = _packed(vectors.where(is_query), blocks, "block").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    pairs = queries.repartition(shards * blocks, "shard", "block").join(_packed(vectors, shards, "shard"), ["size", "shard"])
    found = pairs.mapInPandas(run, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.col("score").asc() if smallest else F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

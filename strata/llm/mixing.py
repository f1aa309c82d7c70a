"""Mixing sources to target weights, to the word where lengths allow it.

Each source gets a budget of words.  Whole passes over the source take the most of it; the rest is
a subset-sum problem, solved on the counts of documents per exact length, never on the documents.
Then a seeded order says which documents of each length are taken once more.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source and length are ranked in so many parts, as there may be very many of them.
PARTS = 4_096


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Budgets of the sources: ``source``, ``source_size`` gain ``target``.

    The k-th source by code point (null last) has the k-th weight, repeating.  Together the targets are all
    words.  A target stops at ``most`` times its source's size and the excess goes to the others by
    weight.  So there is a level such that every target is the smaller of its cap and weight times level:
    with sources ordered by cap per weight, it is the one of the first source that stays below its cap.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before, onwards = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    rows = (sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size")).withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onwards)))
    level = F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(Window.partitionBy())
    return rows.select("source", "source_size", F.least("cap", F.col("weight") * F.coalesce(level, F.lit(float("inf")))).alias("target"))


def subset_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, at most ``counts``, so that their words come to ``budget`` or just below.

    An even share of every length comes first and leaves a few times the greatest length open.
    Bounded-knapsack dynamic programming closes that rest; a small budget is left to it whole.
    """
    open_ = 8 * int(lengths.max())
    taken = np.floor(counts * max(0, budget - open_) / (lengths * counts).sum()).astype(np.int64)
    rest = int(budget - (lengths * taken).sum())
    longest_first = np.argsort(-lengths)
    for i in longest_first:
        if taken[i] < counts[i] and rest - lengths[i] >= open_:
            taken[i] += 1
            rest -= int(lengths[i])
    # reached: bit s is set if some choice among the lengths so far has s words; one number for each length.
    reached, steps, mask = 1, [], (1 << (rest + 1)) - 1
    for i in longest_first:
        spare = min(int(counts[i] - taken[i]), rest // int(lengths[i]))
        chunk = 1
        while spare > 0:
            chunk = min(chunk, spare)
            steps.append((i, chunk, reached))
            reached |= (reached << chunk * int(lengths[i])) & mask
            spare -= chunk
            chunk *= 2
        if reached >> rest & 1:
            break
    total = reached.bit_length() - 1
    for i, chunk, earlier in reversed(steps):
        if not earlier >> total & 1:
            taken[i] += chunk
            total -= chunk * int(lengths[i])
    return taken


def mix_sources(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies``.

    Null is a source of its own.  Null and empty texts have no words; they are taken as often as their
    source is passed in whole.  No document is taken more than ``most`` times.  The choice depends on ids, sources,
    sizes and ``seed`` alone, so reruns agree.  Rows that repeat an id are counted and taken as rows.  An
    empty table gives an empty result.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
            .withColumn("order", order).withColumn("part", F.pmod("order", F.lit(PARTS))).checkpoint())
    lengths = rows.groupBy("source", "size").agg(F.count("*").alias("docs"))
    targets = source_targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size")), weights, most)

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        passes = min(most, int(target // size)) if size else 0
        group["passes"], group["extra"] = passes, 0
        some = group["size"].to_numpy() > 0
        if passes < most and some.any():
            group.loc[some, "extra"] = subset_counts(group["size"].to_numpy()[some], group["docs"].to_numpy()[some], round(target - passes * size))
        return group[["source", "size", "source_size", "target", "passes", "extra"]]

    same_source = lengths.alias("l").join(targets.alias("t"), F.col("l.source").eqNullSafe(F.col("t.source")))
    plans = (same_source.select("l.source", "size", "docs", "source_size", "target").groupBy("source")
             .applyInPandas(plan, "source string, size long, source_size long, target double, passes int, extra long"))

    # The documents taken once more are the first of their source and length in seeded order: first by part, then within it.
    parts = rows.groupBy("source", "size", "part").agg(F.count("*").alias("in_part"))
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)))
    quotas = (parts.alias("p").join(plans.alias("n"), F.col("p.source").eqNullSafe(F.col("n.source")) & (F.col("p.size") == F.col("n.size")))
              .select("p.source", "p.size", "part", "source_size", "target", "passes", (F.col("extra") - F.col("earlier")).alias("quota")))
    within = Window.partitionBy("source", "size", "part").orderBy("order", "doc_id")
    ranked = rows.withColumn("rank", F.row_number().over(within))
    same_part = F.col("r.source").eqNullSafe(F.col("q.source")) & (F.col("r.size") == F.col("q.size")) & (F.col("r.part") == F.col("q.part"))
    return (ranked.alias("r").join(quotas.alias("q"), same_part)
            .select("doc_id", "r.source", "r.size", "source_size", "target", (F.col("passes") + (F.col("rank") <= F.col("quota")).cast("int")).alias("copies")))

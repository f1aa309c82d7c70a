"""All pairs of vectors within an angle of each other, by cells around pivots.

Every vector belongs to the cell of its nearest pivot.  By the triangle inequality a vector can only have a partner in
another cell if it is no further from that cell's pivot than the cell's radius and the angle together, and no further than the
angle from the plane between the two pivots.  Only such vectors are copied to the other cell, and only to cells that come
before their own, so each pair meets once.  Each cell is then joined on its own.

Cells are cut into blocks, and each pair of blocks is a piece of work, so a crowded cell spreads over many tasks.  A piece
returns how many links each vector has and one edge to its group there, never the pairs themselves.  Equal vectors are
compared once and count as often as they occur.

How much the cells spare depends on the data: vectors in clusters meet few others, while vectors spread evenly over many
dimensions lie near most borders, and then most blocks must meet for an exact result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import smallest_ids
from strata.llm.stored import stored
from strata.operators.spread import spread_left_join

#: Vectors per cell aimed at, which is also the largest block.
BLOCK_ROWS = 8_192
#: Vectors from which pivots are chosen, and so the most cells; fuller cells have more blocks.
SAMPLE_ROWS = 2_048
#: Rows of a block that are multiplied at once.
STRIPE_ROWS = 512
#: Allowance for rounding where cells are left out.
MARGIN = 1e-6

PLACED = "node long, copies long, vector binary, size int, cell int, angle double"
PACKED = "size int, cell int, visits boolean, part long, nodes binary, copies binary, vectors binary"
CELL = ["size", "cell"]


def unit_rows(vectors: list) -> np.ndarray:
    """Vectors of one length scaled to length 1; very large and very small ones stay exact enough."""
    rows = np.stack(vectors).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: np.ndarray, count: int, least_cosine: float) -> np.ndarray:
    """Up to ``count`` rows, none within the angle of another, so that a crowd of near copies gets one pivot."""
    chosen = vectors[:1]
    for row in vectors[1:]:
        if len(chosen) < count and (chosen @ row < least_cosine).all():
            chosen = np.vstack([chosen, row])
    return chosen


def reachable(vectors: np.ndarray, own: np.ndarray, pivots: np.ndarray, radii: np.ndarray, least_cosine: float) -> np.ndarray:
    """For each vector and cell, whether a vector of that cell can be within the angle."""
    cosines = np.clip(vectors @ pivots.T, -1, 1)
    between = np.sqrt(np.maximum(2 - 2 * pivots[own] @ pivots.T, 1e-30))
    to_plane = (cosines[np.arange(len(own)), own][:, None] - cosines) / between
    return ((np.arccos(cosines) <= radii + np.arccos(least_cosine) + MARGIN) & (to_plane <= np.sqrt(1 - least_cosine**2) + MARGIN))


def block_links(a: np.ndarray, a_copies: np.ndarray, b: np.ndarray, b_copies: np.ndarray, same: bool, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of links and group of each row of ``a`` and then ``b``; ``same`` tells that both are one block, counted once."""
    shift = 0 if same else len(a)
    links, group = np.zeros(shift + len(b)), np.arange(shift + len(b))
    for start in range(0, len(a), STRIPE_ROWS):
        i, j = np.nonzero(a[start:start + STRIPE_ROWS] @ b.T >= least_cosine)
        i += start
        if same:
            i, j = i[i != j], j[i != j]
        links += np.bincount(i, b_copies[j], len(links))
        if not same:
            links += np.bincount(j + shift, a_copies[i], len(links))
        while (group[i] != group[j + shift]).any():
            low = np.minimum(group[i], group[j + shift])
            for side in (i, j + shift):
                np.minimum.at(group, group[side], low)
                np.minimum.at(group, side, low)
            group = group[group]
    while (group != group[group]).any():
        group = group[group]
    return links.astype(np.int64), group


def _placed(classes: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Unit vectors with their nearest pivot and the angle to it."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].str.len()):
                rows = unit_rows(part["vector"].tolist())
                # A length that the sample lacks is too rare for more than one cell.
                cosines = np.clip(rows @ pivots.get(size, rows[:1] * 0).T, -1, 1)
                yield pd.DataFrame({"node": part["node"], "copies": part["copies"], "vector": [row.tobytes() for row in rows],
                                    "size": size, "cell": cosines.argmax(1), "angle": np.arccos(cosines.max(1))})
    return classes.select("node", "copies", "vector").mapInPandas(run, PLACED)


def _visits(placed: DataFrame, pivots: dict[int, np.ndarray], radii: dict[int, np.ndarray], least_cosine: float) -> DataFrame:
    """A copy of each vector for every earlier cell that can hold a partner."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch[batch["cell"] > 0].groupby("size"):
                for start in range(0, len(part), STRIPE_ROWS):
                    stripe = part.iloc[start:start + STRIPE_ROWS]
                    rows, own = np.frombuffer(b"".join(stripe["vector"]), float).reshape(-1, size), stripe["cell"].to_numpy()
                    near = reachable(rows, own, pivots[size], radii[size], least_cosine)
                    row, cell = np.nonzero(near & (np.arange(near.shape[1]) < own[:, None]))
                    # A vector can visit every cell, so the copies leave in batches of their own.
                    for first in range(0, len(row), BLOCK_ROWS):
                        yield stripe.iloc[row[first:first + BLOCK_ROWS]].assign(cell=cell[first:first + BLOCK_ROWS])
    return placed.mapInPandas(run, PLACED)


def _packed(rows: DataFrame, visits: bool) -> DataFrame:
    """Blocks of each cell's vectors, one row each."""
    def pack(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size, cell, part = key
        return pd.DataFrame([(size, cell, visits, part, block["node"].to_numpy(np.int64).tobytes(), block["copies"].to_numpy(np.int64).tobytes(),
                              b"".join(block["vector"]))])

    parts = rows.groupBy(*CELL).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    dealt = rows.join(parts, CELL).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    return dealt.select(*CELL, "part", "node", "copies", "vector").groupBy(*CELL, "part").applyInPandas(pack, PACKED)


def _links(blocks: DataFrame, least_cosine: float) -> DataFrame:
    """Links and group of each vector in every pair of blocks that must meet."""
    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        size = int(batch["size"].iloc[0])
        sides = [(np.frombuffer(row.nodes, np.int64), np.frombuffer(row.vectors, float).reshape(-1, size), np.frombuffer(row.copies, np.int64))
                 for row in batch.itertuples()]
        (a, a_rows, a_copies), (b, b_rows, b_copies) = sides[0], sides[-1]
        links, group = block_links(a_rows, a_copies, b_rows, b_copies, len(sides) == 1, least_cosine)
        nodes = a if len(sides) == 1 else np.r_[a, b]
        found = np.flatnonzero(links)
        return pd.DataFrame({"a": nodes[found], "b": nodes[group[found]], "links": links[found]})

    homes, guests = F.count_if(~F.col("visits")), F.count_if(F.col("visits"))
    counts = blocks.groupBy(*CELL).agg(homes.alias("homes"), guests.alias("guests"))
    # A pair of blocks is named by a home block and a later one, or by a home block and, counted from -1 down, a visiting one.
    every_home = F.sequence(F.lit(0).cast("long"), F.col("homes") - 1)
    guest = F.when(F.col("guests") > 0, F.sequence(F.lit(-1).cast("long"), -F.col("guests"), F.lit(-1).cast("long"))).otherwise(F.array().cast("array<long>"))
    pair = lambda x, y: F.struct(x.alias("x"), y.alias("y"))
    meets = F.when(F.col("visits"), F.transform(every_home, lambda i: pair(i, -1 - F.col("part")))).otherwise(
        F.concat(F.transform(every_home, lambda i: pair(F.least(i, "part"), F.greatest(i, "part"))), F.transform(guest, lambda i: pair(F.col("part"), i))))
    return (blocks.join(counts.where("homes > 0"), CELL).withColumn("pair", F.explode(meets)).select("*", "pair.*")
            .select(*CELL, "x", "y", "nodes", "copies", "vectors").groupBy(*CELL, "x", "y").applyInPandas(compare, "a long, b long, links long"))


def similar_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.9) -> DataFrame:
    """Group vectors whose cosine is at least ``least_cosine`` (over 0), directly or over others; no pair is missed.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest id in its
    group) and ``kept`` (whether it is that smallest one).

    Vectors are compared with those of their own length.  Vectors that are null, empty, all zero or hold a null or a number that
    isn't finite link with nothing, nor do rows without id, whose component is null.  Rows that repeat an id or a whole row
    count as vectors of their own.  An empty table gives an empty result.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("key", F.when(usable, F.struct(F.xxhash64("vector").alias("x"), F.xxhash64(F.lit(1), "vector").alias("y"))))
    classes = stored(rows.where("key is not null").groupBy("key").agg(F.first("vector").alias("vector"), F.min("id").alias("low"), F.count("*").alias("copies"))
                     .withColumn("node", F.monotonically_increasing_id()), "vector_classes")

    total = classes.count()
    sample = classes.select("vector").orderBy(F.xxhash64("vector"), "node").limit(SAMPLE_ROWS).toPandas()["vector"]
    pivots = {int(size): choose_pivots(unit_rows(part.tolist()), 1 + total // BLOCK_ROWS, least_cosine) for size, part in sample.groupby(sample.str.len())}
    placed = stored(_placed(classes, pivots), "placed_vectors")
    radii = {size: np.zeros(len(rows)) for size, rows in pivots.items()}
    for row in placed.where(F.col("size").isin(list(pivots))).groupBy(*CELL).agg(F.max("angle").alias("angle")).collect():
        radii[row["size"]][row["cell"]] = row["angle"]
    blocks = stored(_packed(placed, False).union(_packed(_visits(placed, pivots, radii, least_cosine), True)), "vector_blocks", large_rows=True)

    links = stored(_links(blocks, least_cosine), "vector_links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = smallest_ids(classes, links.select("a", "b"))
    found = (classes.join(counts, "node", "left").join(groups, "node", "left").where("links is not null or copies > 1")
             .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "low").alias("component_id")))
    return (spread_left_join(rows.select("id", "key"), found, "key", "id")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))

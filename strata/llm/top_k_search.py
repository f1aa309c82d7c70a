"""Exact top-k search by inner product, with MaxScore.

Components are whole numbers and act as term weights: dimension d is a term, its posting list holds
the weight of every vector of the shard.  A query's terms are split by their score bounds.  Those
whose bounds together cannot lift a vector over the k-th best score are non-essential: the
essential lists are traversed in full, the others are probed only for vectors that are
still competitive.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.vectors import nearest, usable_vectors


def max_score(query: np.ndarray, postings: np.ndarray, highest: np.ndarray, lowest: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the k best vectors, best first, ties to the earlier one.

    ``postings``: dimensions by vectors; ``highest``, ``lowest``: their extremes; ``own``: a position to leave out, or -1.
    """
    count = postings.shape[1]
    bounds = np.where(query > 0, query * highest, query * lowest)
    terms = np.argsort(-np.abs(query), kind="stable")
    # rest[i]: the most that the terms from the i-th on can add.
    rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)

    def kth(positions: np.ndarray) -> int | None:
        positions = positions[positions != own]
        if len(positions) < k:
            return None
        return np.sort(query @ postings[:, positions])[-k]

    least = kth(np.arange(min(count, 8 * k + 1)))
    score = np.zeros(count, np.int64)
    alive = None
    for i, term in enumerate(terms):
        if alive is None:
            if least is None or rest[i] > least or i == 0:
                score += query[term] * postings[term]
                continue
            # All that follows is non-essential.  The best so far raise the bar before any probe.
            top = np.argpartition(-score, min(count - 1, 2 * k))[:2 * k + 1]
            least = max(least, kth(top) or least)
            alive = np.flatnonzero(score + rest[i] >= least)
            score = score[alive]
        score += query[term] * postings[term, alive]
        stay = score + rest[i + 1] >= least
        alive, score = alive[stay], score[stay]
    alive = np.arange(count) if alive is None else alive
    alive, score = alive[alive != own], score[alive != own]
    best = np.lexsort((alive, -score))[:k]
    return alive[best], score[best]


def top_k_search(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The k rows of highest inner product for each row whose id is divisible by ``every``, itself left out.

    Components are first turned into floor(scale * x).  Returns query_id, rank (from 1), vec_id, score; ties go to the smaller id.
    Rows without id, without vector or with a null or non-finite component take no part; equal
    rows count once.  Fewer than k others give as many rows; an empty table gives none.
    """
    weights = usable_vectors(vectors, id_col, vector_col).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))

    def search(q_ids, queries, ids, rows):
        postings = np.ascontiguousarray(rows.T).astype(np.int64)
        highest, lowest = postings.max(1), postings.min(1)
        own = np.searchsorted(ids, q_ids)
        own = np.where(ids[np.minimum(own, len(ids) - 1)] == q_ids, own, -1)
        found = [max_score(q, postings, highest, lowest, o, k) for q, o in zip(queries.astype(np.int64), own)]
        return (np.repeat(np.arange(len(found)), [len(x) for x, _ in found]),
                np.concatenate([x for x, _ in found]), np.concatenate([s for _, s in found]))

    return nearest(weights, F.col("id") % every == 0, search, k, smallest=False, score_type="long")

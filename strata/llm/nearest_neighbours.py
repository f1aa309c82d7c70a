"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised on their own, so few centroids give many cells.  A query
visits pairs of centroids in the order of their summed distance, kept by a heap, and measures the
vectors listed there.  It ends when the cells to come are so far that their vectors are very
unlikely to beat the k-th best found.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.vectors import nearest, usable_vectors

CENTROIDS = 16
SAMPLE_ROWS = 8_192
#: Vectors measured at once, and how many standard deviations nearer than expected a vector may still be.
STEP, SIGMAS = 512, 3.5


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means from evenly spaced starting points."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        near = squared(points, centres).argmin(1)
        for c in np.unique(near):
            centres[c] = points[near == c].mean(0)
    return centres


def cells_by_distance(left: np.ndarray, right: np.ndarray):
    """Pairs of positions with their sums, smallest sum first."""
    a, b = np.argsort(left), np.argsort(right)
    heap = [(left[a[0]] + right[b[0]], 0, 0)]
    while heap:
        total, i, j = heapq.heappop(heap)
        yield a[i], b[j], total
        if j + 1 < len(b):
            heapq.heappush(heap, (left[a[i]] + right[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (left[a[i + 1]] + right[b[0]], i + 1, 0))


def nearest_neighbours(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", every: int = 100, k: int = 10,
                       sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The k nearest rows by Euclidean distance for each row whose id is divisible by ``every``, itself left out.

    Centroids are fitted on at most ``sample_rows`` rows, all rows are indexed.  Returns query_id, rank
    (from 1), vec_id, score (the exact distance); ties go to the smaller id.  Rows without id, without
    vector, with a zero vector or a null or non-finite component take no part; equal rows count once.
    Fewer than k others give as many rows; an empty table gives none.
    """
    rows = usable_vectors(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toPandas()["vector"]
    codebooks = {}
    for size in {len(x) for x in sample}:
        points = np.stack([x for x in sample if len(x) == size])
        codebooks[size] = [centroids(half, CENTROIDS) for half in (points[:, :size // 2], points[:, size // 2:])]

    def search(q_ids, queries, ids, points):
        size = points.shape[1]
        halves = [slice(0, size // 2), slice(size // 2, size)]
        books = codebooks.get(size) or [points[:1, h] for h in halves]
        codes = [squared(points[:, h], book).argmin(1) for h, book in zip(halves, books)]
        cell = codes[0] * len(books[1]) + codes[1]
        listed = np.argsort(cell, kind="stable")
        starts = np.searchsorted(cell[listed], np.arange(len(books[0]) * len(books[1]) + 1))
        spread = sum(((points[:, h] - book[code])**2).sum(1) for h, book, code in zip(halves, books, codes)).mean()
        distances = [squared(queries[:, h], book) for h, book in zip(halves, books)]
        of, at, score = [], [], []
        for n, (query, q_id) in enumerate(zip(queries, q_ids)):
            best, far = np.empty(0, int), np.empty(0)
            wait, waiting = [], 0

            def measure(best, far, wait):
                new = np.concatenate(wait)
                new = new[ids[new] != q_id]
                best, far = np.r_[best, new], np.r_[far, np.sqrt(((points[new] - query)**2).sum(1))]
                order = np.lexsort((best, far))[:k]
                return best[order], far[order]

            for i, j, total in cells_by_distance(distances[0][n], distances[1][n]):
                if len(far) == k and total + spread - SIGMAS * 2 * np.sqrt(total * spread / size) > far[-1]**2:
                    break
                c = i * len(books[1]) + j
                if starts[c] < starts[c + 1]:
                    wait.append(listed[starts[c]:starts[c + 1]])
                    waiting += len(wait[-1])
                if waiting >= STEP:
                    best, far = measure(best, far, wait)
                    wait, waiting = [], 0
            if wait:
                best, far = measure(best, far, wait)
            of.append(np.full(len(best), n))
            at.append(best)
            score.append(far)
        return np.concatenate(of), np.concatenate(at), np.concatenate(score)

    return nearest(rows, F.col("id") % every == 0, search, k, smallest=True, score_type="double")

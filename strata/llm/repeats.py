"""Stretches of words that repeat with a period, and texts with the repetition taken out.

A run is a longest stretch in which words ``period`` apart are equal.  Its repeated unit, rotated to begin at the smallest
place, is a Lyndon word: smaller than all its proper endings.  In one of two orders, that of the words or the reverse,
each copy of the unit in the run is the longest Lyndon word that starts there.  The first phase of Baier's suffix sorting
groups suffixes by just these words, so it gives their lengths under both orders, without sorting any further.
Units are then extended to both sides as far as the words agree.

Long runs are rare in most texts.  All their three-word phrases come back soon, so the work is done only on stretches
made of phrases that occur often enough in their text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import in_small_batches
from strata.llm.shingles import MIX

#: Counters of phrases for a batch of texts; phrases that share one only add work.
COUNTERS = np.uint64(23)


def lyndon_lengths(symbols: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Places are grouped by the word that starts there, at first by their symbol.  Groups are taken from the largest word to
    the smallest.  The nearest smaller place before each member has a word that goes on with the member's word, as often
    as members point to it, so it moves to a new group right above its old one.
    """
    alphabet = sorted(set(symbols))
    rank = {symbol: i for i, symbol in enumerate(alphabet)}
    group = [rank[symbol] for symbol in symbols]
    members = [[] for _ in alphabet]
    for i, g in enumerate(group):
        members[g].append(i)
    length = [1] * len(alphabet)
    below, above = list(range(-1, len(alphabet) - 1)), [*range(1, len(alphabet)), -1]
    # Nearest place up to i, counted from 1, whose group is still to come; 0 if none.
    still = list(range(len(symbols) + 1))
    g = len(alphabet) - 1
    while g >= 0:
        own = [i for i in members[g] if group[i] == g]
        for i in own:
            still[i + 1] = i
        pointers = {}
        for i in own:
            j = i
            while still[j] != j:
                still[j] = still[still[j]]
                j = still[j]
            if j:
                pointers[j - 1] = pointers.get(j - 1, 0) + 1
        moved = {}
        for j, times in pointers.items():
            moved.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new, over = len(length), above[old]
            length.append(length[old] + times * length[g])
            below.append(old)
            above.append(over)
            above[old] = new
            if over >= 0:
                below[over] = new
            members.append(moved[times, old])
            for j in moved[times, old]:
                group[j] = new
        g = below[g]
    return [length[g] for g in group]


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading places in which both arrays agree."""
    at, step, most = 0, 16, min(len(a), len(b))
    while at < most:
        differ = a[at:at + step][:most - at] != b[at:at + step][:most - at]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return most


def runs(symbols: np.ndarray, least_length: int = 2, least_periods: int = 2) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), in this order, with the least length and number of periods (2 or more) asked for."""
    found, n = set(), len(symbols)
    for order in (symbols, -symbols):
        lengths = np.array(lyndon_lengths(order.tolist()), np.int64)
        at = np.flatnonzero(np.arange(n) + 2 * lengths <= n) if least_periods > 2 else np.flatnonzero(np.arange(n) + lengths < n)
        # A run of k periods holds k - 1 whole copies of its unit, one after the other.
        for copy in range(1, least_periods - 1):
            after = at + copy * lengths[at]
            at = at[after + lengths[at] <= n]
            after = at + copy * lengths[at]
            at = at[(lengths[after] == lengths[at]) & (symbols[after] == symbols[at])]
        end = {}
        for i, period in zip(at.tolist(), lengths[at].tolist()):
            if i + period <= end.get(period, 0):
                continue
            start = i - _agreement(symbols[:i][::-1], symbols[:i + period][::-1])
            stop = i + period + _agreement(symbols[i:], symbols[i + period:])
            if stop - start >= max(least_length, least_periods * period):
                found.add((start, stop - start, period))
                end[period] = stop
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeated_stretches(codes: np.ndarray, text: np.ndarray, least_length: int, least_periods: int) -> Iterator[tuple[int, int]]:
    """Stretches of the words of all texts that hold every run; ``text`` is each word's text."""
    if len(codes) < least_length or least_length < 3:
        if len(codes):
            cuts = np.flatnonzero(np.diff(text)) + 1
            yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(codes)])
        return
    # In a run of k periods each of its phrases occurs k - 1 times; with a period of one word, all its phrases are equal.
    times = min(least_periods - 1, max(least_length, least_periods) - 2)
    key = text.astype(np.uint64)[2:]
    for i in range(3):
        key = (key ^ codes[i:len(codes) - 2 + i].astype(np.uint64)) * MIX
        key ^= key >> np.uint64(31)
    key = (key * MIX >> (np.uint64(64) - COUNTERS)).astype(np.int64)
    often = (np.bincount(key, minlength=1)[key] >= times) & (text[2:] == text[:-2])
    edges = np.flatnonzero(np.diff(np.r_[False, often, False]))
    for start, stop in edges.reshape(-1, 2).tolist():
        if stop - start + 2 >= least_length:
            yield start, stop + 2


def runs_of_texts(texts: Sequence[list[bytes]], least_length: int, least_periods: int) -> list[list[tuple[int, int, int]]]:
    """The runs of the words of each text."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(sizes) - sizes
    every = np.empty(sizes.sum(), object)
    every[:] = [word for words in texts for word in words]
    codes, text = pd.factorize(every)[0], np.repeat(np.arange(len(texts)), sizes)
    found = [[] for _ in texts]
    for start, stop in _repeated_stretches(codes, text, least_length, least_periods):
        own = text[start]
        found[own] += [(start - int(first[own]) + at, length, period) for at, length, period in runs(codes[start:stop], least_length, least_periods)]
    return [sorted(rows, key=lambda run: (run[0], run[2])) for rows in found]


def collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> str:
    """The words, joined by blanks, with only the first period of each run."""
    if found:
        keep = np.ones(len(words), bool)
        for start, length, period in found:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words).decode("utf-8", "replace")


def find_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least_length: int = 6, least_periods: int = 4) -> DataFrame:
    """Find periodic runs of words in every whole text and take the repetition out.

    Returns ``doc_id``, ``runs`` (structs of ``start``, ``length``, ``period`` in words, by start, then period) and
    ``collapsed`` (the words that remain, joined by blanks).  Words end at ASCII white space.  Runs have at least
    ``least_length`` words and ``least_periods`` (2 or more) periods; they may overlap.

    A null text has no runs and a null ``collapsed``; an empty one has no runs and an empty one.  Rows are taken one by one, so
    repeated rows and ids, and null ids, come back as they are.  An empty table gives an empty result.
    """
    if least_periods < 2:
        raise ValueError("a run has at least two periods")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(text or "").encode("utf-8", "replace").split() for text in batch["text"]]
            found = runs_of_texts(texts, least_length, least_periods)
            yield pd.DataFrame({
                "doc_id": batch["id"].astype("Int64"),
                "runs": [[dict(start=a, length=b, period=c) for a, b, c in rows] for rows in found],
                "collapsed": [None if text is None else collapsed(*row) for text, *row in zip(batch["text"], texts, found)]})

    rows = in_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")

"""Sampled segmentation of texts into the pieces of a SentencePiece vocabulary, and back.

A text's segmentations are the paths of a lattice of pieces.  Forward filtering sums the weights of
all paths to each position; backward sampling then draws a path from the end, each with its exact
probability.  Pieces never cross from a word into the blank before the next one, so the lattice
falls apart into short runs.  Equal runs share a forward pass, and one uniform number per run drives
its draw: it comes from the row's key, so a key always gets the same segmentation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import in_small_batches

#: Blanks with the word after them, however long.
RUN = re.compile(" +[^ ]*|[^ ]+")
#: Positions after which the sums of all paths are scaled, so that those of long runs stay in the range of numbers.
SCALE_STEPS = 16
#: Characters whose runs share a forward pass.
CHUNK_CHARS = 1_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
#: The blank mark is an ordinary character in a text; while encoding, a lone surrogate, which no text holds, stands for it.
MARK, MARK_IN_TEXT = "▁", "\udc81"
#: Another lone surrogate ends each run.
END = "\udc80"


def uniform(key: int, count: int) -> np.ndarray:
    """``count`` numbers from 0 to 1 that depend on the key alone."""
    x = np.uint64(key) + np.arange(1, count + 1, dtype=np.uint64) * BASE
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def piece_hash(piece: str) -> int:
    key = 0
    for c in piece:
        key = (key * int(BASE) + ord(c) + 1) % 2**64
    return key


class PieceModel:
    """Pieces with their weights.

    The weight of a piece follows Zipf's law by its rank in the vocabulary; ``sharpness`` over 1 favours
    frequent pieces, under 1 evens them out.  Characters without a piece of their own become byte pieces.
    """

    def __init__(self, pieces: Sequence[str], byte_ids: Sequence[int], sharpness: float = 1.0):
        self.size = len(pieces)
        self.byte_ids = np.asarray(byte_ids, np.int32)
        self.surface = [p.replace(MARK, " ").encode() for p in pieces]
        for value, i in enumerate(byte_ids):
            self.surface[i] = bytes([value])
        special = {*byte_ids, *(i for i, p in enumerate(pieces) if re.fullmatch("<.+>", p) or not p)}
        plain = {p.replace(MARK, " "): i for i, p in enumerate(pieces) if i not in special}
        # All beginnings of pieces by hash; -1 where a beginning is no piece itself.
        beginnings = {p[:n]: -1 for p in plain for n in range(1, len(p))} | plain
        keys = np.array([piece_hash(p) for p in beginnings], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.fromiter(beginnings.values(), np.int32)[order]
        self.longest = max(map(len, plain))
        self.weights = (np.arange(self.size) + 10.0) ** -sharpness

    @classmethod
    def load(cls, path: str, sharpness: float = 1.0) -> PieceModel:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        return cls([model.id_to_piece(i) for i in range(model.vocab_size())], byte_ids, sharpness)

    def _lattice(self, codes: np.ndarray, level: np.ndarray, run: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pieces by length and end position; unknown characters get numbers from the vocabulary's size on."""
        pieces = np.full((self.longest, offsets[-1]), -1, np.int32)
        at, key = np.flatnonzero(codes != ord(END)), np.uint64(0)
        for n in range(self.longest):
            code = codes[at + n]
            inside = code != ord(END)
            at, key, code = at[inside], key if n == 0 else key[inside], code[inside]
            key = key * BASE + code + np.uint64(1)
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            alive = self.keys[found] == key
            if n == 0:
                lost = at[~alive | (self.ids[found] < 0)]
                pieces[0, offsets[level[lost] + 1] + run[lost]] = self.size + codes[lost].astype(np.int32)
            at, key, found = at[alive], key[alive], self.ids[found[alive]]
            if not len(at):
                return pieces[:n + 1]
            whole = at[found >= 0]
            pieces[n, offsets[level[whole] + n + 1] + run[whole]] = found[found >= 0]
        return pieces

    def _filter(self, runs: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward pass over distinct runs, longest first.

        Position t of all runs that reach it lies together, from ``offsets[t]`` on.  Returns the offsets and, by
        position, the cumulated chances of each length of the piece that ends there, and those pieces.
        """
        lengths = np.fromiter(map(len, runs), np.int64, len(runs))
        reach = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), side="right")
        offsets = np.r_[0, np.cumsum(reach)]
        codes = np.frombuffer(END.join([*runs, END * self.longest]).encode("utf-32-le", "surrogatepass"), np.uint32)
        run = np.repeat(np.arange(len(runs)), lengths + 1)
        level = np.arange(len(run)) - np.repeat(np.cumsum(lengths + 1) - lengths - 1, lengths + 1)
        pieces = self._lattice(codes, level, run, offsets)
        chances = np.where(pieces >= 0, self.weights[np.minimum(pieces, self.size - 1)], 0)
        sums, totals = np.ones(offsets[-1]), np.ones(offsets[-1])
        for t in range(1, len(reach)):
            here, total = slice(offsets[t], offsets[t + 1]), 0.0
            for n in range(min(t, len(pieces))):
                before = offsets[t - n - 1]
                total = total + chances[n, here] * sums[before:before + reach[t]]
                chances[n, here] = total
            chances[min(t, len(pieces)):, here] = total
            sums[here] = totals[here] = total
            if t % SCALE_STEPS == 0:
                for before in range(max(0, t - len(pieces)), t + 1):
                    sums[offsets[before]:offsets[before] + reach[t]] /= total
        return offsets, np.ascontiguousarray((chances / totals).T), np.ascontiguousarray(pieces.T)

    def encode(self, texts: Sequence[str], keys: Sequence[int]) -> list[np.ndarray]:
        """Piece ids of each text, drawn by its 64-bit key."""
        if not len(texts):
            return []
        runs = [RUN.findall(" " + text.replace(MARK, MARK_IN_TEXT)) for text in texts]
        counts = np.fromiter(map(len, runs), np.int64, len(runs))
        which, distinct = pd.factorize(np.array([r for rs in runs for r in rs], object))
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
        order = np.argsort(-lengths, kind="stable")
        offsets, chances, pieces = self._filter(distinct[order])
        run, at = np.argsort(order)[which], lengths[which]

        draw = np.concatenate([uniform(key, count) for key, count in zip(keys, counts)])
        of = np.arange(len(which))
        sizes, steps = np.zeros(len(which), np.int64), []
        while len(of):
            place = offsets[at] + run
            row = chances[place]
            n = np.minimum((row <= draw[:, None]).sum(1), row.shape[1] - 1)
            i = np.arange(len(n))
            low = np.where(n > 0, row[i, n - 1], 0)
            # What is left of the number within the chosen share is uniform again.
            draw = np.minimum((draw - low) / np.maximum(row[i, n] - low, 1e-300), 1 - 2**-53)
            steps.append((of, pieces[place, n]))
            sizes[of] += 1
            at = at - n - 1
            more = at > 0
            of, run, at, draw = of[more], run[more], at[more], draw[more]
        last = np.cumsum(sizes)
        out = np.empty(last[-1], np.int32)
        for i, (of, ids) in enumerate(steps):
            out[last[of] - 1 - i] = ids
        bounds = np.r_[0, last][np.r_[0, np.cumsum(counts)]]
        return [self._with_bytes(out[a:b]) for a, b in zip(bounds, bounds[1:])]

    def _with_bytes(self, ids: np.ndarray) -> np.ndarray:
        unknown = np.flatnonzero(ids >= self.size)
        if not len(unknown):
            return ids
        spelled = [chr(c).replace(MARK_IN_TEXT, MARK).encode() for c in (ids[unknown] - self.size).tolist()]
        sizes = np.ones(len(ids), np.int64)
        sizes[unknown] = [len(s) for s in spelled]
        out = np.repeat(ids, sizes)
        out[out >= self.size] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return out

    def decode(self, ids: Sequence[int]) -> str:
        """The text of the pieces, exactly."""
        return b"".join(map(self.surface.__getitem__, ids)).decode()[1:]


def encode_pieces(docs: DataFrame, model: PieceModel, *, id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """Sampled pieces of every whole text: ``doc_id``, ``pieces``, ``n_pieces``, ``lossless`` (decoding gives the text back).

    The draw depends on ``seed`` and the row's id (null counts as a key of its own), so reruns and
    repeated rows agree.  A null text has null pieces; an empty one has the one piece of a leading blank.
    An empty table gives an empty result.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chunk = batch["text"].str.len().fillna(0).cumsum() // CHUNK_CHARS
            for _, part in batch.groupby(chunk.astype(int)):
                filled = np.flatnonzero(part["text"].notna())
                texts = part["text"].iloc[filled].tolist()
                found = model.encode(texts, [xxhash.xxh64_intdigest(key, seed) for key in part["key"].iloc[filled]])
                pieces = np.full(len(part), None, object)
                for i, ids in zip(filled, found):
                    pieces[i] = ids
                lossless = pd.Series([None] * len(part), dtype=object)
                lossless.iloc[filled] = [model.decode(ids.tolist()) == text for ids, text in zip(found, texts)]
                yield pd.DataFrame({"doc_id": part["id"].astype("Int64").to_numpy(object, na_value=None), "pieces": pieces,
                                    "n_pieces": pd.array([None if x is None else len(x) for x in pieces], "Int64"), "lossless": lossless})

    rows = in_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"),
                                         F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "doc_id long, pieces array<int>, n_pieces long, lossless boolean")


def decode_pieces(encoded: DataFrame, model: PieceModel, *, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """Texts of piece lists: ``doc_id``, ``text``; null pieces give null."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["id"].astype("Int64"),
                                "text": [None if x is None else model.decode(x) for x in batch["pieces"]]})

    rows = in_small_batches(encoded).select(F.col(id_col).cast("long").alias("id"), F.col(pieces_col).alias("pieces"))
    return rows.mapInPandas(run, "doc_id long, text string")

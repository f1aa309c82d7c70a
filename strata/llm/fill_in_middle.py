"""Fill-in-the-middle training texts: a text cut in three, its parts marked and put in another order.

The parts of a text are exchanged in place.  Sentinels go in at the cuts, and two neighbouring segments of the
buffer change places by three reversals: each segment, then both together.  The same rotations, run backwards,
restore the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import in_small_batches

SENTINELS = ("<P>", "<S>", "<M>")
TRANSFORMED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Swap the segments ``start:middle`` and ``middle:end`` of ``buffer``."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearrange(text: str, cuts: tuple[int, int], form: str, sentinels: tuple[str, str, str] = SENTINELS) -> str:
    """The text's prefix, suffix and middle (form ``psm``) or its suffix, prefix and middle (``spm``), each after its sentinel.

    ``cuts`` are the characters, in order, at which the middle and the suffix begin.
    """
    prefix, suffix, middle = (s.encode() for s in sentinels)
    buffer = bytearray(text.encode())
    first, second = len(text[:cuts[0]].encode()), len(text[:cuts[1]].encode())
    buffer[second:second] = suffix
    buffer[first:first] = middle
    buffer[:0] = prefix
    first += len(prefix)
    second += len(prefix) + len(middle)
    # Now: prefix, middle, suffix.
    exchange(buffer, first, second, len(buffer))
    if form == "spm":
        exchange(buffer, 0, first, first + len(buffer) - second)
    return buffer.decode()


def restore(output: str, form: str, sentinels: tuple[str, str, str] = SENTINELS) -> str:
    """The text that :func:`rearrange` was given."""
    if form == "plain":
        return output
    prefix, suffix, middle = (s.encode() for s in sentinels)
    buffer = bytearray(output.encode())
    if form == "spm":
        exchange(buffer, 0, buffer.index(prefix), buffer.index(middle))
    exchange(buffer, buffer.index(suffix), buffer.index(middle), len(buffer))
    for sentinel in (suffix, middle, prefix):
        at = buffer.index(sentinel)
        del buffer[at:at + len(sentinel)]
    return buffer.decode()


def draws(key: str, count: int = 4) -> list[int]:
    """Whole numbers below 2**32 that depend on ``key`` alone."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    return [int(digest[8 * i:8 * i + 8], 16) for i in range(count)]


def fill_in_middle(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """Cut every whole text at two drawn characters and mark and rearrange its parts.

    Returns ``doc_id``, ``n`` (characters), ``form`` (``psm``, ``spm`` or ``plain``), ``prefix_chars``, ``middle_chars`` and
    ``output``.  ``plain_percent`` of the texts stay as they are, as do empty ones and those that hold a sentinel; their part
    lengths are null.  Of the others, ``suffix_first_percent`` begin with the suffix.  A null text counts as empty.

    Draws depend on ``seed`` and the id, so rows of one id are cut by the same numbers, and reruns agree; rows without id
    share one draw.  An empty table gives an empty result.
    """
    def one(doc, text: str | None) -> tuple:
        text = text or ""
        a, b, plain, first = draws(f"{seed}:{'' if pd.isna(doc) else int(doc)}")
        if not text or plain % 100 >= 100 - plain_percent or any(s in text for s in sentinels):
            return len(text), "plain", None, None, text
        low, high = sorted((a % (len(text) + 1), b % (len(text) + 1)))
        form = "spm" if first % 100 < suffix_first_percent else "psm"
        return len(text), form, low, high - low, rearrange(text, (low, high), form, sentinels)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([one(*row) for row in zip(batch["id"], batch["text"])], columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            yield pd.concat([batch["id"].rename("doc_id").astype("Int64"), rows.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})], axis=1)

    rows = in_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, TRANSFORMED)


def restored_texts(transformed: DataFrame, *, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """The rows of :func:`fill_in_middle` with the original text, rebuilt from ``output`` and ``form`` alone, as ``restored``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            numbers = {c: batch[c].astype("Int64") for c in ("doc_id", "prefix_chars", "middle_chars")}
            yield batch.assign(**numbers, restored=[restore(o, f, sentinels) for o, f in zip(batch["output"], batch["form"])])

    return in_small_batches(transformed).mapInPandas(run, f"{TRANSFORMED}, restored string")

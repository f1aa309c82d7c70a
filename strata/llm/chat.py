"""Repairing the roles of conversations at least cost, and rendering them for training.

A legal conversation may open with one system turn; then user and assistant take turns, the user first.
Dynamic programming over this automaton decides for each turn whether it stays, is merged
into the one before, gets another role, or has an empty turn put before it.

The cheapest costs between any two states over a stretch of turns form a small matrix, and matrices of neighbouring
stretches combine.  So a conversation of any length is cut into chunks of a fixed number of rows, only matrices meet in
one place, and each chunk is then repaired on its own between its known first and last state.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import in_small_batches

CHUNK_TURNS = 4_096
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["", "system", "user", "assistant"]
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT, RELABEL = 1.0, 1.5, 2.0


def steps_for(role: int) -> tuple[np.ndarray, dict[tuple[int, int], tuple[str, int]]]:
    """Costs from state to state when a turn of ``role`` (0: unknown) comes, and how each step is made: action, inserted role."""
    cost, how = np.full((4, 4), np.inf), {}

    def offer(before: int, after: int, price: float, action: str, inserted: int = START) -> None:
        price += 0.0 if after == role else RELABEL
        if price < cost[before, after]:
            cost[before, after] = price
            how[before, after] = (action if after == role else "relabel" if action == "keep" else f"relabel+{action}", inserted)

    for before, following in NEXT.items():
        for after in following:
            offer(before, after, 0.0, "keep")
            for later in NEXT[after]:
                offer(before, later, INSERT, "insert", after)
        if before != START:
            offer(before, before, MERGE, "merge")
    return cost, how


STEPS = [steps_for(role) for role in range(4)]


def combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Cheapest costs over two stretches in a row."""
    return (first[:, :, None] + second[None]).min(1)


def summary(roles: Sequence[int]) -> np.ndarray:
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = combined(total, STEPS[role][0])
    return total


def cheapest_path(costs: Sequence[np.ndarray], first: int, last: int | None = None) -> list[int]:
    """States before, between and after the stretches at least cost; ties go to the lower state."""
    reached = [np.where(np.arange(4) == first, 0.0, np.inf)]
    for cost in costs:
        reached.append((reached[-1][:, None] + cost).min(0))
    path = [int(reached[-1].argmin()) if last is None else last]
    for cost, before in zip(reversed(costs), reversed(reached[:-1])):
        path.append(int((before + cost[:, path[-1]]).argmin()))
    return path[::-1]


def clean(text: str | None) -> str:
    """Text that can't be taken for the marks around turns."""
    return (text or "").replace("<|", "< |")


def repaired(roles: Sequence[int], texts: Sequence[str | None], first: int, last: int, ends: bool) -> Iterator[tuple[str, str, str]]:
    """Role, action and rendered text of each turn.  A turn is closed where the next one opens, or at the conversation's end."""
    states = cheapest_path([STEPS[r][0] for r in roles], first, last)
    for i, (role, text) in enumerate(zip(roles, texts)):
        before, after = states[i], states[i + 1]
        action, inserted = STEPS[role][1][before, after]
        close = "" if before == START else "<|im_end|>\n"
        if action.endswith("merge"):
            out = "\n" + clean(text)
        else:
            empty = f"<|im_start|>{ROLES[inserted]}\n<|im_end|>\n" if inserted else ""
            out = f"{close}{empty}<|im_start|>{ROLES[after]}\n{clean(text)}"
        yield ROLES[after], action, out + ("<|im_end|>\n" if ends and i == len(roles) - 1 else "")


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the partition, and each row's number among its conversation's rows there; a conversation's rows follow each other."""
    part, last, count = TaskContext.get().partitionId(), None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id")
        ids, missing = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
        opens = np.r_[last != (ids[0], missing[0]), (ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1])]
        at = np.arange(len(ids))
        number = at - np.maximum.accumulate(np.where(opens, at, -count))
        last, count = (ids[-1], missing[-1]), int(number[-1]) + 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(ids), part)), pa.array(number)], names=[*batch.schema.names, "part", "number"])


def numbered_turns(rows: DataFrame) -> DataFrame:
    """Number each conversation's rows from 0 by turn (null last), role and text, and cut them into chunks of ``CHUNK_TURNS`` rows.

    All rows are sorted over many partitions, so a conversation may span several; then the rows of the partitions before are added.
    """
    order = [F.col("conv_id"), F.col("turn").isNull(), *map(F.col, ("turn", "role", "text"))]
    rows = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_numbered, "conv_id long, turn long, role int, text string, part long, number long").checkpoint())
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # A partition continues one conversation at most, so this table is small.
    continued = rows.groupBy("conv_id", "part").count().withColumn("before", F.sum("count").over(earlier)).where("before is not null")
    same = F.col("r.conv_id").eqNullSafe(F.col("c.conv_id")) & (F.col("r.part") == F.col("c.part"))
    number = F.col("number") + F.coalesce("before", F.lit(0))
    return (rows.alias("r").join(F.broadcast(continued.alias("c")), same, "left").select("r.conv_id", number.alias("number"), "turn", "role", "text")
            .withColumn("chunk", F.floor(F.col("number") / CHUNK_TURNS)))


def format_conversations(turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Repair and render all conversations: ``conv_id``, ``turn``, ``place``, ``role``, ``action``, ``rendered``.

    A conversation's ``rendered`` texts, joined by ``turn`` (null last) and ``place``, are the whole conversation.  Exact repeats of a
    row count once; different rows of one turn follow each other by role and text.  Turns without number come last.
    Rows without conversation id form one conversation.  Null texts are empty, null and unknown roles are relabelled.
    An empty table gives an empty result.
    """
    role = F.coalesce(*[F.when(F.lower(F.trim("role_in")) == name, i) for i, name in enumerate(ROLES) if name], F.lit(0))
    rows = (in_small_batches(turns).select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                                           F.col(role_col).alias("role_in"), F.col(text_col).alias("text")).distinct()
            .select("conv_id", "turn", role.alias("role"), "text"))
    rows = numbered_turns(rows)

    def chunks(*columns: str) -> DataFrame:
        return rows.groupBy("conv_id", "chunk").agg(F.array_sort(F.collect_list(F.struct("number", *columns))).alias("turns"))

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield pd.DataFrame({"conv_id": part["conv_id"].astype("Int64"), "chunk": part["chunk"],
                                "cost": [summary(roles).ravel() for roles in part["roles"]]})

    def plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            out = []
            for conv, parts in zip(part["conv_id"].astype("Int64").to_numpy(object, na_value=None), part["parts"]):
                path = cheapest_path([np.asarray(p["cost"]).reshape(4, 4) for p in parts], START)
                out += [(conv, p["chunk"], a, b, i == len(parts) - 1) for i, (p, a, b) in enumerate(zip(parts, path, path[1:]))]
            yield pd.DataFrame(out, columns=["conv_id", "chunk", "first", "last", "ends"]).astype({"conv_id": "Int64"})

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            out = []
            for row in part.itertuples():
                found = repaired([t["role"] for t in row.turns], [t["text"] for t in row.turns], row.first, row.last, row.ends)
                out += [(row.conv_id, t["turn"], t["number"], *f) for t, f in zip(row.turns, found)]
            yield pd.DataFrame(out, columns=["conv_id", "turn", "place", "role", "action", "rendered"]).astype({"conv_id": "Int64", "turn": "Int64"})

    costs = (chunks("role").select("conv_id", "chunk", F.col("turns.role").alias("roles"))
             .mapInPandas(summaries, "conv_id long, chunk long, cost array<double>"))
    planned = (costs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "cost"))).alias("parts"))
               .mapInPandas(plans, "conv_id long, chunk long, first int, last int, ends boolean"))
    same = F.col("c.conv_id").eqNullSafe(F.col("p.conv_id")) & (F.col("c.chunk") == F.col("p.chunk"))
    return (chunks("turn", "role", "text").alias("c").join(planned.alias("p"), same).select("c.conv_id", "turns", "first", "last", "ends")
            .mapInPandas(render, "conv_id long, turn long, place long, role string, action string, rendered string"))

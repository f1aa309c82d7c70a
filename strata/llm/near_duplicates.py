"""Near-duplicate documents: a forest of sorted signatures links most of them, an exact join finds what is left.

Texts with equal sets of shingles form a class, and classes are compared.  Each class has a signature of
minimum hashes.  A tree of the forest sorts all signatures by its own order of their values; the neighbours in
that order share the longest prefixes, so dense regions are compared at greater depth than sparse ones.

Of the neighbours, each class is first compared with one, then each two groups that came of it by one pair.  So a
family of near copies takes few comparisons, however many of its members are neighbours.

Neighbours alone can miss a link.  So put all shingles in one order, rare ones first: two sets that are alike
enough must share some shingles among the first of each.  Classes that meet in the lists of so many shingles and
aren't in one group yet are compared too, and no link is lost.  Lists within one group are dropped, so a family of
near copies isn't paired out; long lists are cut into blocks, and each pair of blocks is a piece of work of its own.

Most pairs are ruled out by parity sketches, which are far smaller than the sets and never reject a pair that is
alike enough.  Only the texts of pairs that remain are moved, and links are confirmed on their full sets.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import in_small_batches
from strata.llm.components import connected_components, smallest_ids
from strata.llm.shingles import MIX, alike, shingle_set
from strata.llm.stored import stored
from strata.operators.spread import spread_left_join

#: Places of the table that counts shingles, and its parts.  Any order of shingles finds all pairs; one by true counts is faster.
COUNTERS, SLICES = 1 << 24, 64
#: Values of a signature, sorted orders of them, and the values by which an order sorts.
LABELS, TREES, TREE_LABELS = 64, 8, 12
#: Places in a sorted order over which rows are compared.  Large families are linked almost whole this way, so few of their pairs are left to the join.
REACH = 4
#: Bytes of the shortest sketch, and of the one that goes with each row of a list.
SKETCH_BYTES = 64
#: Longest list of one shingle that is compared in one piece.
BLOCK_ROWS = 1_024
#: Bits that mark the hashes of needed texts, and bits in one row of that table; it never takes more than 16 MB.
MARKS, MARKS_PER_ROW = 1 << 27, 1 << 15
#: Pairs that a task holds before it returns them.
PAIRS_PER_BATCH = 1_000_000

Pandas = Iterator[pd.DataFrame]


def _shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of all texts hit each place of a table of fixed size, as one byte on a logarithmic scale."""
    def counted(batches: Pandas) -> Pandas:
        table = np.zeros(COUNTERS, np.uint8)
        for batch in batches:
            for text in batch["text"]:
                at = _places(shingle_set(text, size))
                table[at] += table[at] < 255
        parts = [(i, zlib.compress(part.tobytes(), 1)) for i, part in enumerate(table.reshape(SLICES, -1)) if part.any()]
        yield pd.DataFrame(parts, columns=["slice", "counts"])

    def summed(batches: Pandas) -> Pandas:
        total = {}
        for batch in batches:
            for i, part in zip(batch["slice"], batch["counts"]):
                total[i] = total.get(i, 0) + np.frombuffer(zlib.decompress(part), np.uint8).astype(np.int64)
        yield pd.DataFrame([(i, (8 * np.log2(1 + x)).astype(np.uint8).tobytes()) for i, x in total.items()], columns=["slice", "counts"])

    schema = "slice int, counts binary"
    table = np.zeros((SLICES, COUNTERS // SLICES), np.uint8)
    for row in texts.select("text").mapInPandas(counted, schema).repartition("slice").mapInPandas(summed, schema).collect():
        table[row["slice"]] = np.frombuffer(row["counts"], np.uint8)
    return table.ravel()


def _places(shingles: np.ndarray) -> np.ndarray:
    """Places of shingles in the table of counts."""
    return (shingles >> np.uint64(65 - COUNTERS.bit_length())).astype(np.int64)


def least_meetings(size):
    """How many of their rarest shingles two sets must share, by the size of the smaller one: one, and one more for every forty."""
    return 1 + size // 40


def rarest(shingles: np.ndarray, percent: int, counts: np.ndarray) -> np.ndarray:
    """The first shingles in the common order, as many as make sets that are ``percent`` alike share :func:`least_meetings` of them."""
    least = -(-percent * len(shingles) // 100)
    return shingles[np.argsort(counts[_places(shingles)], kind="stable")[:len(shingles) - least + least_meetings(len(shingles))]]


def signature(shingles: np.ndarray) -> np.ndarray:
    """One byte for the smallest shingle of each of ``LABELS`` equal ranges; an empty range takes that of the next one.

    Two sets agree in a byte about as often as they share a shingle.
    """
    starts = np.arange(LABELS, dtype=np.uint64) << np.uint64(58)
    at = np.r_[np.searchsorted(shingles, starts), len(shingles)]
    filled = np.flatnonzero(at[:-1] < at[1:])
    source = filled[np.searchsorted(filled, np.arange(LABELS)) % len(filled)]
    steps = ((source - np.arange(LABELS)) % LABELS).astype(np.uint64)
    return (((shingles[at[source]] + steps) * MIX) >> np.uint64(56)).astype(np.uint8)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of a power of two of hash values, whether an odd number of shingles has it; four to eight bits a shingle.

    Shingles that two sets share cancel out, so where the sketches differ, the sets differ at least as often.
    """
    bits = max(8 * SKETCH_BYTES, 1 << int(4 * len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1)


def folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch of the same set with ``size`` bytes, a smaller power of two."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


def least_difference(a: np.ndarray, b: np.ndarray) -> int:
    """A number of shingles in which the sets of two sketches must differ."""
    size = min(len(a), len(b))
    return int(np.bitwise_count(folded(a, size) ^ folded(b, size)).sum())


def _measured(size: int, percent: int, counts: np.ndarray) -> Callable[[Pandas], Pandas]:
    """Set size, digest, signature, sketch and rarest shingles of each text; copies in a batch have only the first two."""
    def run(batches: Pandas) -> Pandas:
        for batch in batches:
            rows, known = [], set()
            for doc, text in zip(batch["id"], batch["text"]):
                found = shingle_set(text, size)
                if not len(found):
                    rows.append((0, None, None, None, None))
                    continue
                key = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                if key in known or pd.isna(doc):
                    rows.append((len(found), key, None, None, None))
                    continue
                known.add(key)
                # Forty bits of a shingle make smaller lists; where two shingles share them, pairs are added, never lost.
                first = rarest(found, percent, counts) >> np.uint64(24)
                rows.append((len(found), key, signature(found).tobytes(), parity_sketch(found).tobytes(),
                             first.view(np.uint8).reshape(-1, 8)[:, :5].tobytes()))
            yield pd.concat([batch[["id", "text_hash"]], pd.DataFrame(rows, columns=["n_shingles", "members", "labels", "parity", "rarest"])], axis=1)
    return run


def _neighbours(prefix: int) -> Callable[[Pandas], Pandas]:
    """Pairs of rows at most ``REACH`` places apart in a sorted order that share at least ``prefix`` values."""
    def run(batches: Pandas) -> Pandas:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            before = 0 if last is None else len(last)
            if before:
                batch = pd.concat([last, batch], ignore_index=True)
            last = batch.iloc[-REACH:]
            tree, node = batch["tree"].to_numpy(), batch["node"].to_numpy()
            labels = np.frombuffer(b"".join(batch["labels"]), np.uint8).reshape(len(batch), -1)[:, :prefix]
            for step in range(1, REACH + 1):
                right = np.arange(max(before, step), len(batch))
                left = right - step
                near = (labels[left] == labels[right]).all(1) & (tree[left] == tree[right])
                a, b = node[left[near]], node[right[near]]
                yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})
    return run


def _forest_pairs(classes: DataFrame) -> DataFrame:
    """Neighbours in all sorted orders of the signatures."""
    def orders(batches: Pandas) -> Pandas:
        for batch in batches:
            labels = np.frombuffer(b"".join(batch["labels"]), np.uint8).reshape(-1, LABELS)
            for tree in range(TREES):
                mine = labels[:, np.random.default_rng(tree).permutation(LABELS)[:TREE_LABELS]]
                yield pd.DataFrame({"tree": tree, "node": batch["node"], "labels": [x.tobytes() for x in mine]})

    # Among more signatures, longer prefixes agree by chance; this length keeps such pairs to a small share of the classes.
    prefix = int(np.log(max(1, classes.count())) / np.log(256) + 2)
    # Equal prefixes are put in a random order that differs by tree, so that large families are linked crosswise.
    return (classes.select("node", "labels").mapInPandas(orders, "tree int, node long, labels binary")
            .withColumn("tie", F.xxhash64("tree", "node")).repartitionByRange("tree", "labels", "tie")
            .sortWithinPartitions("tree", "labels", "tie").mapInPandas(_neighbours(prefix), "a long, b long").distinct())


def _forest_links(classes: DataFrame, confirmed: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links among the neighbours, enough to connect nearly all that are alike; the join on rare shingles finds the others."""
    smallest = F.min("a").over(Window.partitionBy("b"))
    pairs = stored(_forest_pairs(classes).withColumn("first", F.col("a") == smallest), "forest_pairs")
    links = stored(confirmed(pairs.where("first").select("a", "b")), "links")
    groups = connected_components(links)
    between = pairs.where("not first")
    for end in "ab":
        between = (between.join(groups.toDF(end, f"group_{end}"), end, "left")
                   .withColumn(f"group_{end}", F.coalesce(f"group_{end}", end)))
    between = (between.where("group_a <> group_b").groupBy(F.least("group_a", "group_b"), F.greatest("group_a", "group_b"))
               .agg(F.min(F.struct("a", "b")).alias("pair")).select("pair.*"))
    return links.union(stored(confirmed(between), "links"))


def _listed(batches: Pandas) -> Pandas:
    """One row per class and rare shingle."""
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.iloc[start:start + 1000]
            sizes = part["rarest"].str.len().to_numpy() // 5
            whole = np.zeros((sizes.sum(), 8), np.uint8)
            whole[:, :5] = np.frombuffer(b"".join(part["rarest"]), np.uint8).reshape(-1, 5)
            yield pd.DataFrame({"shingle": whole.view(np.int64)[:, 0], **{c: np.repeat(part[c].to_numpy(), sizes) for c in ("node", "component")}})


def _whole_lists(batches: Pandas) -> Pandas:
    """Regroup sorted rows so that no list is cut; a list has at most two blocks of rows."""
    rest = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[["shingle", "x", "y"]].to_numpy()
        new = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        if rest and (rest[-1][["shingle", "x", "y"]].to_numpy()[-1] != keys[0]).any():
            yield pd.concat(rest, ignore_index=True)
            rest = []
        if len(new):
            yield pd.concat([*rest, batch.iloc[:new[-1]]], ignore_index=True)
            rest = []
        rest.append(batch.iloc[new[-1] if len(new) else 0:])
    if rest:
        yield pd.concat(rest, ignore_index=True)


def _list_pairs(percent: int) -> Callable[[Pandas], Pandas]:
    """Pairs of different components in each list that can be alike by their sizes and short sketches.

    ``meetings`` counts the lists in which a pair meets, ``least`` is the number it needs over all lists.  Pairs are counted
    up within a task before they are returned.
    """
    def counted(found: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.concat(found).groupby(["a", "b", "least"], as_index=False).sum()

    def pairs(rows: pd.DataFrame) -> Pandas:
        shingle, x, y, block, node, component, size = (rows[c].to_numpy() for c in ("shingle", "x", "y", "block", "node", "component", "n_shingles"))
        sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
        left = np.arange(len(rows))
        for step in range(1, len(rows)):
            left = left[left + step < len(rows)]
            left = left[(shingle[left] == shingle[left + step]) & (x[left] == x[left + step]) & (y[left] == y[left + step])]
            if not len(left):
                break
            right = left + step
            fit = (component[left] != component[right]) & ((block[left] != block[right]) | (x[left] == y[left]))
            i, j = left[fit], right[fit]
            differ = np.maximum(np.bitwise_count(sketch[i] ^ sketch[j]).sum(1, dtype=np.int64), np.abs(size[i] - size[j]))
            fit = (100 + percent) * differ <= (100 - percent) * (size[i] + size[j])
            i, j = i[fit], j[fit]
            yield pd.DataFrame({"a": np.minimum(node[i], node[j]), "b": np.maximum(node[i], node[j]),
                                "least": least_meetings(np.minimum(size[i], size[j])), "meetings": 1})

    def run(batches: Pandas) -> Pandas:
        found, held = [], 0
        for rows in _whole_lists(batches):
            for some in pairs(rows):
                found.append(some)
                held += len(some)
                if held > PAIRS_PER_BATCH:
                    found = [counted(found)]
                    held = len(found[0])
                    if held > PAIRS_PER_BATCH // 2:
                        yield found.pop()
                        held = 0
        if found:
            yield counted(found)
    return run


def _placed(rows: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """The rarest shingles of each class and its group.

    Most classes have been measured once and are in no group yet; their shingles, which take much room, aren't moved for this.
    """
    special = stored(members.join(groups, "node", "left").where("measured > 1 or component is not null")
                     .select("members", F.col("node").alias("chosen"), "component"), "grouped_classes")
    measured = _with_marks(rows.where("rarest is not null and id is not null").select("node", "members", "rarest"), special, F.xxhash64("members"))
    alone = measured.where("not marked").select("node", "rarest", F.col("node").alias("component"))
    return alone.union(measured.where("marked").join(special, "members", "left").where("chosen is null or chosen = node")
                       .select("node", "rarest", F.coalesce("component", "node")))


def _remaining_pairs(placed: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that share enough of their rarest shingles and can be alike."""
    in_list = Window.partitionBy("shingle")
    lists = stored(placed.mapInPandas(_listed, "shingle long, node long, component long")
                   .select("*", F.count("*").over(in_list).alias("rows"), F.min("component").over(in_list).alias("low"),
                           F.max("component").over(in_list).alias("high")).where("low < high").drop("low", "high"), "shingle_lists")
    def shortened(batches: Pandas) -> Pandas:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "n_shingles": batch["n_shingles"], "sketch": [folded(np.frombuffer(x, np.uint8), SKETCH_BYTES).tobytes() for x in batch["parity"]]})

    sketches = rows.where("parity is not null").select("node", "n_shingles", "parity").mapInPandas(shortened, "node long, n_shingles long, sketch binary")
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    return (lists.join(sketches, "node").withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", other)
            .withColumn("x", F.least("block", "other")).withColumn("y", F.greatest("block", "other")).drop("rows", "other")
            .repartition("shingle", "x", "y").sortWithinPartitions("shingle", "x", "y")
            .mapInPandas(_list_pairs(percent), "a long, b long, least long, meetings long")
            .groupBy("a", "b").agg(F.sum("meetings").alias("meetings"), F.max("least").alias("least")).where("meetings >= least").select("a", "b"))


def _with_marks(rows: DataFrame, needed: DataFrame, key: Column) -> DataFrame:
    """The rows and whether their ``key``, a hash, may be among those of the needed ones; none that is needed is left unmarked."""
    place = F.pmod(key, F.lit(MARKS))
    part, bit = F.floor(place / MARKS_PER_ROW), place % MARKS_PER_ROW
    marks = needed.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (bit % 8).cast("int") + 1)) > 0
    return (rows.withColumn("part", part).join(F.broadcast(marks), "part", "left")
            .withColumn("marked", F.coalesce(marked, F.lit(False))).drop("part", "marks"))


def _marked(rows: DataFrame, needed: DataFrame, key: Column | None = None) -> DataFrame:
    """The rows whose hashes, those of their texts by default, may be among the needed ones, found without moving any row."""
    return _with_marks(rows, needed, F.col("text_hash") if key is None else key).where("marked").drop("marked")


def _confirmed(pairs: DataFrame, rows: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full sets are alike; only pairs that the sketches leave open need their texts."""
    def possible(batches: Pandas) -> Pandas:
        for batch in batches:
            most = (100 - percent) * (batch["n_a"] + batch["n_b"]).to_numpy()
            least = [least_difference(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)) for a, b in zip(batch["parity_a"], batch["parity_b"])]
            least = np.maximum(np.array(least, np.int64), np.abs(batch["n_a"] - batch["n_b"]).to_numpy())
            yield batch.loc[(100 + percent) * least <= most, ["a", "b"]]

    def check(batches: Pandas) -> Pandas:
        for batch in batches:
            sets = {}
            for node, text in [*zip(batch["a"], batch["text_a"]), *zip(batch["b"], batch["text_b"])]:
                if node not in sets:
                    sets[node] = shingle_set(text, size)
            yield batch.loc[[alike(sets[a], sets[b], percent) for a, b in zip(batch["a"], batch["b"])], ["a", "b"]]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.toDF(*[name if c == "node" else f"{c}_{name}" for c in df.columns])

    # With a stored size, Spark can send the pairs, which are few, to the rows; only the sketches of their classes are moved.
    pairs = stored(pairs, "candidate_pairs")
    paired = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "paired_classes")
    sketches = _marked(rows.select("node", F.col("n_shingles").alias("n"), "parity"), paired, F.xxhash64("node")).join(paired, "node", "left_semi")
    open_pairs = stored(pairs.join(side(sketches, "a"), "a").join(side(sketches, "b"), "b").mapInPandas(possible, "a long, b long"), "open_pairs")
    needed = stored(rows.select("node", "id", "text_hash").join(
        open_pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node"), "needed_texts")
    found = stored(_marked(texts, needed).join(needed, ["id", "text_hash"]).dropDuplicates(["id", "text_hash"]).select("node", "text"), "pair_texts")
    return open_pairs.join(side(found, "a"), "a").join(side(found, "b"), "b").mapInPandas(check, "a long, b long")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` alike (Jaccard), directly or over others.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (set size), ``component_id`` (smallest
    id in its group) and ``kept`` (whether it is that smallest one).

    A text of fewer words counts as one shingle.  Null, empty and blank texts have no shingles and
    stay alone.  A row without id is alone and kept, its component is null.  Each row goes by its own text,
    also where rows repeat an id.  An empty table gives an empty result.
    """
    texts = in_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"), F.col(text_col).alias("text"))
    rows = stored(texts.mapInPandas(_measured(words, percent, _shingle_counts(texts, words)), "id long, text_hash long, n_shingles long, "
                                    "members binary, labels binary, parity binary, rarest binary")
                  .withColumn("node", F.monotonically_increasing_id()), "shingle_sets")
    first = F.min(F.when(F.col("labels").isNotNull(), F.struct("id", "node")))["node"]
    members = stored(rows.where("members is not null and id is not null").groupBy("members")
                     .agg(first.alias("node"), F.min("id").alias("low"), F.count("*").alias("copies"), F.count("labels").alias("measured")), "shingle_classes")
    classes = rows.join(members.select("node"), "node", "left_semi")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return _confirmed(pairs, rows, texts, words, percent)

    links = _forest_links(classes, confirmed)
    placed = _placed(rows, members, connected_components(links))
    links = links.union(stored(confirmed(_remaining_pairs(placed, rows, percent)), "links"))

    grouped = (members.join(smallest_ids(members, links), "node", "left").where("component_id is not null or copies > 1")
               .select("members", F.coalesce("component_id", "low").alias("component_id")))
    return (spread_left_join(rows.select("id", "n_shingles", "members", "node"), grouped, "members", "node")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))

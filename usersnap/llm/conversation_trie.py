"""A trie of conversations: which of them start alike, and how many words that saves.

Every prefix of a conversation has a digest, so prefixes are looked up and never
compared turn by turn. The trie is a table of compacted nodes: an edge runs over
all turns up to the next place where conversations part or one ends. A node is
found by its handle, the prefix whose length is the two-fattest number (the one
that most powers of two divide) on its edge. With these handles a conversation
finds the node where it leaves the trie by a binary search over its own length: a
few joins, whatever the trie's depth.

Conversations go in by batches, each several times larger than the last. At the end
the edges are expanded, so that each prefix has a row of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usersnap.workspace import stored

#: Shares of the distinct conversations that the batches hold.
BATCHES = (1, 4, 16)

_WORD = r"[^\x20\x09-\x0D]+"


def _root() -> Column:
    """The digest of no turns."""
    return F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))


def _fattest(low: str, high: str) -> Column:
    """The number above `low` and up to `high` that the largest power of two divides."""
    return F.expr(f"{high} & shiftleft(-1L, cast(floor(log2({low} ^ {high})) as int))")


def _running(rows: DataFrame, values: dict[str, Column], total: Callable, add: Callable) -> DataFrame:
    """Running totals over the turns of each conversation.

    Rows are dealt to parts by order, so a long conversation has several. What its
    earlier parts come to is added: at most one row for each part, which is why it
    can be broadcast.
    """
    inside = Window.partitionBy("part", "conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", "part").agg(*[total(v).alias(k) for k, v in values.items()])
    carried = sums.select("conv_id", "part", *[total(k).over(earlier).alias(f"{k}_before") for k in values]).where(F.col(f"{next(iter(values))}_before").isNotNull())
    totals = rows.withColumns({k: total(v).over(inside) for k, v in values.items()}).join(F.broadcast(carried), ["conv_id", "part"], "left")
    return totals.withColumns({k: add(F.col(k), F.coalesce(f"{k}_before", F.lit(0).cast("long"))) for k in values}).drop(*[f"{k}_before" for k in values])


def prefixes(turns: DataFrame) -> DataFrame:
    """One row for each conversation and depth: the digest of its first turns.

    Returns conv_id, depth (from 1), node (digest), above (digest without the last
    turn) and words (words of all turns so far). Turns are in the order of `turn`,
    NULL first; those with the same number in an order given by their content.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), text, role).alias("y"), F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words")
    )
    dealt = stored(marked.repartitionByRange("conv_id", F.asc_nulls_first("turn"), "x", "y").withColumn("part", F.spark_partition_id()), "conversations")
    placed = stored(_running(dealt, {"depth": F.lit(1).cast("long"), "words": F.col("n_words")}, F.sum, lambda a, b: a + b), "conversations")
    own = {"node_x": F.xxhash64("depth", "x"), "node_y": F.xxhash64("depth", "y")}
    digested = _running(placed, own, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    node = F.struct(F.col("node_x").alias("x"), F.col("node_y").alias("y"))
    above = F.struct(F.col("node_x").bitwiseXOR(own["node_x"]).alias("x"), F.col("node_y").bitwiseXOR(own["node_y"]).alias("y"))
    return stored(digested.select("conv_id", "depth", node.alias("node"), above.alias("above"), "words"), "conversations")


def _located(strings: DataFrame, paths: DataFrame, edges: DataFrame) -> DataFrame:
    """The deepest node that each string runs through whole, by fat binary search (column low: its depth)."""
    at = paths.select("conv_id", "depth", "node")
    own_handle = at.select(F.col("conv_id").alias("rep"), F.col("depth").alias("handle_at"), F.col("node").alias("handle"))
    handles = stored(edges.withColumn("handle_at", _fattest("low", "high")).join(own_handle, ["rep", "handle_at"]).select("handle", F.col("low").alias("edge_low"), F.col("high").alias("edge_high"), F.col("node").alias("extent")), "conversations")
    state = strings.select("conv_id", "size", F.lit(0).cast("long").alias("low"), F.col("size").alias("high"))
    settled = state.where("low >= high")
    while not (searching := state.where("low < high")).isEmpty():
        asked = searching.withColumn("depth", _fattest("low", "high")).join(at.withColumnRenamed("node", "handle"), ["conv_id", "depth"])
        met = asked.join(handles, "handle", "left")
        ends = met.join(at.select("conv_id", F.col("depth").alias("edge_high"), F.col("node").alias("reached")), ["conv_id", "edge_high"], "left")
        through, met_one = F.coalesce(F.col("reached") == F.col("extent"), F.lit(False)), F.col("edge_low").isNotNull()
        low = F.when(through, F.col("edge_high")).when(met_one, F.col("edge_low")).otherwise(F.col("low"))
        high = F.when(through, F.col("high")).when(met_one, F.col("edge_low")).otherwise(F.col("depth") - 1)
        state = stored(ends.select("conv_id", "size", low.alias("low"), high.alias("high")), "conversations")
        settled = settled.unionByName(state.where("low >= high"))
    return settled.select("conv_id", "size", "low")


def _left_at(located: DataFrame, paths: DataFrame, edges: DataFrame) -> DataFrame:
    """How deep each string stays in the trie, the last edge included (column at)."""
    at = paths.select("conv_id", "depth", "node")
    first = at.select(F.col("conv_id").alias("rep"), F.col("depth").alias("first_at"), F.col("node").alias("first"))
    ways = edges.withColumn("first_at", F.col("low") + 1).join(first, ["rep", "first_at"]).select("first", "rep", F.col("high").alias("edge_high"))
    onward = located.where("low < size").withColumn("depth", F.col("low") + 1).join(at.withColumnRenamed("node", "first"), ["conv_id", "depth"])
    taken = onward.join(ways, "first").select("conv_id", "low", "rep", "edge_high")
    along = taken.join(at, "conv_id").where("depth > low and depth <= edge_high")
    theirs = at.withColumnRenamed("conv_id", "rep")
    shared = along.join(theirs, ["rep", "depth", "node"]).groupBy("conv_id").agg(F.max("depth").alias("at"))
    return located.join(shared, "conv_id", "left").withColumn("at", F.coalesce("at", "low"))


def _inserted(batch: DataFrame, nodes: DataFrame | None, paths: DataFrame, edges: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes (node, high, rep) and edges after a batch of strings has gone in."""
    if edges is None:
        left = batch.withColumns({"low": F.lit(0).cast("long"), "at": F.lit(0).cast("long")})
    else:
        left = stored(_left_at(_located(batch, paths, edges), paths, edges), "conversations")
    rows = paths.join(left, "conv_id")
    # Where strings leave an edge, where they end, and where those that are new part from each other.
    stops = rows.where("(depth = at and at > low) or depth = size").select("node", F.col("depth").alias("high"), "conv_id")
    parting = rows.where("depth > at").groupBy("above", "depth").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.min("conv_id").alias("conv_id")).where("a != b and depth > 1")
    new = stops.unionByName(parting.select(F.col("above").alias("node"), (F.col("depth") - 1).alias("high"), "conv_id")).withColumnRenamed("conv_id", "rep")
    known = new if nodes is None else nodes.unionByName(new)
    nodes = stored(known.groupBy("node", "high").agg(F.min("rep").alias("rep")), "conversations")
    # The edge of a node starts at the node before it on the path of its representative.
    before = Window.partitionBy("conv_id").orderBy("depth")
    on_path = paths.join(nodes.select("rep").distinct().withColumnRenamed("rep", "conv_id"), "conv_id", "left_semi").join(nodes, "node")
    linked = on_path.withColumns({"low": F.lag("depth", 1, 0).over(before), "parent": F.coalesce(F.lag("node").over(before), _root())})
    return nodes, stored(linked.where("conv_id = rep").select("node", "rep", "low", "high", "parent"), "conversations")


def subtree_totals(tree: DataFrame, totals: dict[str, Callable]) -> DataFrame:
    """Totals over the subtree of every node, itself included.

    `tree` has the columns node, parent (NULL for the root) and those named in
    `totals`, each with `F.sum` or `F.min`. Each round doubles how far down a total reaches.
    """
    both = {F.sum: lambda a, b: a + F.coalesce(b, F.lit(0)), F.min: F.least}
    state = tree.select("node", F.col("parent").alias("up"), *totals)
    while not (below := state.where("up is not null")).isEmpty():
        given = below.groupBy(F.col("up").alias("node")).agg(*[total(c).alias(f"{c}_below") for c, total in totals.items()])
        ways = state.select(F.col("node").alias("up"), F.col("up").alias("next"))
        moved = below.join(ways, "up").drop("up").withColumnRenamed("next", "up").unionByName(state.where("up is null"))
        joined = moved.join(given, "node", "left")
        state = stored(joined.select("node", "up", *[both[total](F.col(c), F.col(f"{c}_below")).alias(c) for c, total in totals.items()]), "conversations")
    return state.drop("up")


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, which come in order; nothing but the current digest is held."""
    current, digest = None, hashlib.sha256()
    done: list[tuple[int, int, str]] = []

    def handed(rows: list) -> pa.RecordBatch:
        x, y, hexed = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(hexed, pa.string())], names=["x", "y", "ends_sha256"])

    for batch in batches:
        x, y, ids = (batch.column(c).to_numpy() for c in ("x", "y", "conv_id"))
        starts = np.flatnonzero(np.concatenate([[True], (x[1:] != x[:-1]) | (y[1:] != y[:-1])])) if len(x) else []
        for a, b in zip(starts, [*starts[1:], len(x)], strict=True):
            listed = ",".join(map(str, ids[a:b].tolist())).encode()
            if current == (x[a], y[a]):
                digest.update(b"," + listed)
            else:
                if current is not None:
                    done.append((int(current[0]), int(current[1]), digest.hexdigest()))
                current, digest = (x[a], y[a]), hashlib.sha256(listed)
        if done:
            yield handed(done)
            done = []
    if current is not None:
        yield handed([(int(current[0]), int(current[1]), digest.hexdigest())])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every sequence of turns that some conversation starts with, as a tree.

    `turns` has conv_id, turn, role and text; a NULL role or text is empty, rows without
    conv_id are left out. `conversations` (column conv_id) may name conversations
    without turns. Returns one row per node, the root without turns included: conv_id
    (the smallest that starts so), depth (turns), parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens (words that conversations share with another one, over the
    node's subtree) and ends_sha256 (of the ids of conversations that end there, in
    ascending order, comma-joined). Without conversations there are no rows.
    """
    paths = prefixes(turns)
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("conv_id", F.col("last.depth").alias("size"), F.col("last.node").alias("node"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        empty = named.join(last, "conv_id", "left_anti").select("conv_id", F.lit(0).cast("long").alias("size"), _root().alias("node"))
        last = last.unionByName(empty)
    ends = stored(last, "conversations")
    alike = stored(ends.groupBy("node", "size").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "conversations")
    strings = alike.where("size > 0").select("conv_id", "size")
    paths = stored(paths.join(strings.select("conv_id"), "conv_id", "left_semi"), "conversations")

    nodes = edges = None
    share = F.pmod(F.xxhash64("conv_id"), F.lit(sum(BATCHES)))
    for k, size in enumerate(BATCHES):
        first = sum(BATCHES[:k])
        batch = strings.where((share >= first) & (share < first + size))
        nodes, edges = _inserted(batch, nodes, paths, edges)

    root = alike.select(_root().alias("node"), F.lit(None).cast("long").alias("rep"), F.lit(-1).cast("long").alias("low"), F.lit(0).cast("long").alias("high"), F.lit(None).cast(edges.schema["parent"].dataType).alias("parent")).limit(1)
    children = edges.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    words_at = paths.select(F.col("conv_id").alias("rep"), F.col("depth"), "words")
    known = edges.unionByName(root).join(children, "node", "left").join(alike.select("node", "conv_id", "n_convs"), "node", "left")
    known = known.join(words_at.withColumnsRenamed({"depth": "high", "words": "words_high"}), ["rep", "high"], "left").join(words_at.withColumnsRenamed({"depth": "low", "words": "words_low"}), ["rep", "low"], "left")
    zeros = {c: F.coalesce(c, F.lit(0)) for c in ("n_children", "n_convs", "words_high", "words_low")}
    tree = stored(known.withColumns(zeros).withColumn("n_leaves", (F.col("n_children") == 0).cast("long")), "conversations")
    members = subtree_totals(tree, {"n_convs": F.sum, "conv_id": F.min, "n_leaves": F.sum})
    tree = tree.drop("n_convs", "conv_id", "n_leaves").join(members, "node").withColumn("saved", (F.col("n_convs") - 1) * (F.col("words_high") - F.col("words_low")))
    tree = stored(tree, "conversations")
    saved = subtree_totals(tree, {"saved": F.sum}).withColumnRenamed("saved", "saved_below")
    parents = tree.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    hashed = ends.select("node.x", "node.y", "conv_id").repartition("x", "y").sortWithinPartitions("x", "y", "conv_id").mapInArrow(_digested, "x long, y long, ends_sha256 string")
    hashed = hashed.select(F.struct("x", "y").alias("node"), "ends_sha256")
    whole = tree.join(saved, "node").join(parents, "parent", "left").join(hashed, "node", "left")

    # An edge over several turns is a node for each of them.
    expanded = whole.withColumn("depth", F.explode(F.sequence(F.col("low") + 1, F.col("high")))).withColumn("before", F.col("depth") - 1)
    before = words_at.withColumnsRenamed({"depth": "before", "words": "words_before"})
    expanded = expanded.join(before, ["rep", "before"], "left")
    is_end, is_start = F.col("depth") == F.col("high"), F.col("before") == F.col("low")
    above = (F.col("n_convs") - 1) * (F.coalesce("words_before", F.lit(0)) - F.col("words_low"))
    return expanded.select(
        "conv_id",
        "depth",
        F.when(is_start, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(is_end, F.col("n_children")).otherwise(F.lit(1)).cast("long").alias("n_children"),
        "n_leaves",
        (F.col("saved_below") - above).alias("saved_tokens"),
        F.when(is_end, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))).otherwise(F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )

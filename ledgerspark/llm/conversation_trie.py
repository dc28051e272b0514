"""The prefix trie of conversations: which of them begin with the same turns,
and how much text a cache of shared beginnings would save.

Each distinct sequence of first turns is a node. Totals over subtrees come from
contracting the tree in rounds of a few joins, each of which does both:

* compress: in chains of nodes with a single child, every few nodes, of which no
  two are neighbours, are taken out, and their parents take over their children;
* rake: leaves add their totals to their parents and go.

The table of each round tells what a node had gathered when it went, and the child
whose total was still missing. Once no node is left, these tables are read
backwards and give every node its total. Long conversations take a number of
rounds that grows with the logarithm of their length."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved

ROOT = b""


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each turn's node and its parent: digests of all turns so far. The rows
    come ordered by conversation and turn."""
    conversation, key, depth = None, ROOT, 0
    for batch in batches:
        parents, keys, depths = [], [], []
        for own, turn in zip(batch["conv_id"].to_pylist(), batch["said"].to_pylist()):
            if own != conversation:
                conversation, key, depth = own, ROOT, 0
            parents.append(key)
            key, depth = hashlib.sha256(key + turn).digest()[:16], depth + 1
            keys.append(key)
            depths.append(depth)
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["chars"], *(pa.array(x, pa.binary()) for x in (parents, keys)), pa.array(depths, pa.int64())],
                                         ["conv_id", "chars", "parent", "node", "depth"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's comma-joined conversation ids. The rows come
    ordered by node and id, so a node of any size is read as a stream."""
    node, digest = None, None
    for batch in batches:
        nodes, out = [], []
        for own, i in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
            if own != node:
                if digest:
                    nodes.append(node)
                    out.append(digest.hexdigest())
                node, digest = own, hashlib.sha256(str(i).encode())
            else:
                digest.update(f",{i}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(out, pa.string())], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def subtree_sums(tree: DataFrame, *columns: str) -> DataFrame:
    """``node`` and the sum of each of ``columns`` (long) over the node and all
    below it, for a tree with the columns node and parent (null for the root)."""
    below = {c: f"{c}_below" for c in columns}
    gathered = [(F.col(c) + F.coalesce(below[c], F.lit(0))).alias(c) for c in columns]
    left, rounds = tree.select("node", "parent", *columns), []
    while True:
        children = left.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n"), F.min("node").alias("child"))
        draw = lambda c: F.xxhash64(c, F.lit(len(rounds)))
        # Of two neighbours in a chain only the one of the smaller draw can be taken out.
        inside = (F.col("n") == 1) & F.col("parent").isNotNull() & (draw("node") < draw("parent")) & (draw("node") < draw("child"))
        now = saved(left.join(children, "node", "left").select("*", F.col("n").isNull().alias("leaf"), F.coalesce(inside, F.lit(False)).alias("inside")), "tree")
        if now.isEmpty():
            break
        rounds.append(now)
        # compress: what hangs below a node that is taken out moves up to its parent
        out = now.where("inside")
        moved = out.select(F.col("node").alias("parent"), F.col("parent").alias("new_parent"))
        rest = now.where("not inside").join(moved, "parent", "left").withColumn("parent", F.coalesce("new_parent", "parent"))
        # rake: all leaves go; parents take the sums of both
        given = (rest.where("leaf").select("parent", *columns).unionByName(out.select("parent", *columns))
                 .groupBy(F.col("parent").alias("node")).agg(*[F.sum(c).alias(below[c]) for c in columns]))
        left = rest.where("not leaf").join(given, "node", "left").select("node", "parent", *gathered)
    totals = tree.select("node", *columns).limit(0)
    for now in reversed(rounds):
        totals = totals.unionByName(now.where("leaf").select("node", *columns))
        known = totals.select(F.col("node").alias("child"), *[F.col(c).alias(below[c]) for c in columns])
        totals = saved(totals.unionByName(now.where("inside").join(known, "child").select("node", *gathered)), "totals")
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node: ``conv_id`` (the smallest conversation that
    begins with it), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in its subtree, itself included), ``saved_chars``
    (over its subtree, the code points of each node's last text for all its
    conversations but one) and ``ends_sha256`` (the digest of the comma-joined ids
    of the conversations that end there, in ascending order).

    ``turns`` has conv_id (long), turn, role and text. Turns are in the order of
    turn, null first, and equal ones in that of role and text; a null role or text
    is an empty one. ``conversations`` (conv_id) adds those without turns. Without
    any conversation there is no node. Other columns are left out."""
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    said = turns.select("conv_id", "turn", empty("role").alias("role"), empty("text").alias("text"))
    ordered = (said.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
               .select("conv_id", F.unhex(F.sha2(F.concat(F.length("role"), F.lit(" "), "role", "text"), 256)).alias("said"),
                       F.length("text").cast("long").alias("chars")))
    steps = saved(ordered.mapInArrow(_keys, "conv_id long, chars long, parent binary, node binary, depth long"), "conversation-steps")

    ids = steps.select("conv_id").unionByName(turns.sparkSession.createDataFrame([], "conv_id long") if conversations is None else conversations.select("conv_id"))
    ids = ids.distinct()
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("chars"), "conv_id", "n_convs")
    nodes = steps.groupBy("node", "parent", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = saved(nodes.unionByName(root), "nodes")

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "saved_chars": (F.col("n_convs") - 1) * F.col("chars")}), "nodes")
    totals = subtree_sums(nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")), "n_leaves", "saved_chars")

    last = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    last = ids.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node"))
    ends = (last.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_digests, "node binary, ends_sha256 string"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("saved_chars").join(totals, "node").join(ends, "node", "left").join(above, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

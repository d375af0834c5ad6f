"""A prefix trie of conversations: which beginnings are shared, by how many, and how much text that repeats.

Every prefix of a conversation has a digest that continues the digest of the prefix before
it.  A count-min sketch of all digests screens them: it never counts too few, so an estimate
of one proves that a prefix belongs to one conversation only.  What follows such a prefix is
a tail, whose nodes are complete as they are; only the other prefixes are shuffled and
grouped exactly.  The sketch has a fixed size.  When it fills up it proves less and more is
shuffled, and the result stays the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import scan
from tillstream.llm.common import map_arrow, stored

# A prefix's digest is a polynomial in the digests of its turns: that of two stretches follows from theirs.
PRIME, BASE = 2**127 - 1, 0x2545F4914F6CDD1D9E3779B97F4A7C15
ROOT = bytes(16)
SKETCH_ROWS, SKETCH_CELLS, BLOCK = 3, 1 << 21, 1 << 16
IDS_A_CHUNK = 4096
PREFIX = "conv_id long, depth long, node binary, parent binary, chars long, before long, ends boolean"
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, cells: int = SKETCH_CELLS) -> DataFrame:
    """One row per node: a distinct sequence of first turns (role and text), down from the empty one.

    ``turns`` has the columns ``conv_id, turn, role, text``; others are ignored.  Turns are
    taken by ``turn``, nulls first, then by role and a digest of the text.  A null role or
    text is empty, and rows without a ``conv_id`` are left out.  ``ids`` may name further
    conversations (``conv_id``), which then have no turns.  Without any conversation there is
    no node.

    Returns, for every node, the smallest ``conv_id`` that begins with it, its ``depth`` in
    turns, the same id of the node above, ``n_convs`` that begin with it, ``n_children``,
    ``n_leaves`` below or at it, ``saved_tokens`` (the code points that need no second
    computation when every node of the subtree is computed once) and ``ends_sha256``, the
    digest of the ids that end there, ascending and joined by commas.
    """
    every = stored(_prefixes(turns, ids), "prefixes")
    sketch = every.sparkSession.sparkContext.broadcast(_sketch(every, cells))
    screened = stored(_screen(every, sketch), "screened-prefixes")
    tails = screened.where("alone").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *_single())
    return tails.unionByName(_exact(screened.where("not alone").drop("alone")))


def _single() -> list:
    """The figures of a node that one conversation has for itself."""
    text = F.when(F.col("ends"), F.col("conv_id").cast("string")).otherwise("")
    return [F.lit(1).cast("long").alias("n_convs"), F.when(F.col("ends"), 0).otherwise(1).cast("long").alias("n_children"),
            F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"), F.sha2(text, 256).alias("ends_sha256")]


def _prefixes(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Every prefix of every conversation, the empty one included, with the text before its last turn and in it."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    slim = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").alias("turn"), role.alias("role"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.length(text).cast("long").alias("chars"))
    ranged = scan.in_order(slim, "conv_id", [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]).drop("turn", "role")

    def add(value: tuple, row: dict) -> tuple:
        n, power, total, chars = value
        return n + 1, power * BASE % PRIME, (total * BASE + int(row["digest"], 16)) % PRIME, chars + row["chars"]

    def join(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], a[1] * b[1] % PRIME, (a[2] * b[1] + b[2]) % PRIME, a[3] + b[3]

    start = (0, 1, 0, 0)
    known = scan.borders(ranged, "conv_id", start, add, join, ["digest", "chars"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value, following = known.get(TaskContext.get().partitionId(), (start, None))
        held, out = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if held and held["conv_id"] != row["conv_id"]:
                    held["ends"], value = True, start
                if held:
                    out.append(held)
                if not value[0]:
                    out.append({"conv_id": row["conv_id"], "depth": 0, "node": ROOT, "parent": None, "chars": 0, "before": 0, "ends": False})
                above = _node(value)
                value = add(value, row)
                held = {"conv_id": row["conv_id"], "depth": value[0], "node": _node(value), "parent": above,
                        "chars": row["chars"], "before": value[3] - row["chars"], "ends": False}
            if out:
                yield _batch(out)
                out = []
        if held:
            held["ends"] = held["conv_id"] != following
            yield _batch([held])

    found = map_arrow(ranged, run, PREFIX)
    if ids is None:
        return found
    rest = (ids.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
            .join(ranged.select("conv_id").distinct(), "conv_id", "left_anti"))
    return found.unionByName(rest.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"),
        F.lit(0).cast("long").alias("chars"), F.lit(0).cast("long").alias("before"), F.lit(True).alias("ends")))


def _node(value: tuple) -> bytes:
    """The digest of a prefix; no other prefix has that of the empty one."""
    return ((value[2] << 1) | 1).to_bytes(16, "big") if value[0] else ROOT


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "depth": pa.int64(), "node": pa.binary(), "parent": pa.binary(),
             "chars": pa.int64(), "before": pa.int64(), "ends": pa.bool_()}
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(kinds.items())))


def _cells(nodes: pa.Array, cells: int) -> np.ndarray:
    """The cell of every digest in every row of the sketch."""
    halves = np.frombuffer(b"".join(nodes.to_pylist()), "<u8").reshape(-1, 2)
    return np.stack([(halves[:, 0] + np.uint64(i) * (halves[:, 1] | np.uint64(1))) % np.uint64(cells) for i in range(SKETCH_ROWS)]).astype(np.int64)


def _sketch(every: DataFrame, cells: int) -> np.ndarray:
    """How many prefixes fall into every cell, where two stands for two or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros((SKETCH_ROWS, cells), np.uint8)
        for batch in batches:
            if batch.num_rows:
                for row, found in zip(own, _cells(batch.column(0), cells)):
                    at, n = np.unique(found, return_counts=True)
                    row[at] = np.minimum(row[at] + np.minimum(n, 2), 2)
        flat = own.reshape(-1)
        for block in range(0, len(flat), BLOCK):
            if flat[block:block + BLOCK].any():
                yield pa.record_batch([[block], [zlib.compress(flat[block:block + BLOCK].tobytes(), 1)]], ["block", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, None
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = np.frombuffer(zlib.decompress(counts.as_py()), np.uint8)
                if block == last:
                    total = np.minimum(total + own, 2).astype(np.uint8)
                    continue
                if last is not None:
                    yield pa.record_batch([[last], [zlib.compress(total.tobytes(), 1)]], ["block", "counts"])
                last, total = block, own
        if last is not None:
            yield pa.record_batch([[last], [zlib.compress(total.tobytes(), 1)]], ["block", "counts"])

    schema = "block long, counts binary"
    parts = map_arrow(every.select("node"), count, schema).repartition("block").sortWithinPartitions("block")
    flat = np.zeros(SKETCH_ROWS * cells, np.uint8)
    for row in map_arrow(parts, merge, schema).toLocalIterator():
        own = np.frombuffer(zlib.decompress(row.counts), np.uint8)
        flat[row.block:row.block + len(own)] = own
    return flat.reshape(SKETCH_ROWS, cells)


def _screen(every: DataFrame, sketch) -> DataFrame:
    """Mark the nodes below a prefix that is proved to belong to one conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                above = batch.column(3).fill_null(ROOT)
                cells = _cells(above, sketch.value.shape[1])
                least = np.min([row[at] for row, at in zip(sketch.value, cells)], axis=0)
                alone = (least == 1) & batch.column(3).is_valid().to_numpy(zero_copy_only=False)
                yield pa.record_batch([*batch.columns, pa.array(alone)], [*batch.schema.names, "alone"])

    return map_arrow(every, run, f"{PREFIX}, alone boolean")


def _exact(rows: DataFrame) -> DataFrame:
    """The nodes of all prefixes that may be shared.

    A subtree needs no walk.  Of every conversation, ``known`` is the text that a smaller
    one has too: that of its nodes with another smallest member.  Summed over the members of
    a node, it counts all text of the subtree that repeats, and the text above the node once
    for every member but the smallest.  A leaf is counted by its smallest member.
    """
    nodes = stored(rows.groupBy("node").agg(
        F.min("conv_id").alias("low"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"),
        F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("before").alias("above")), "trie-nodes")
    shared = nodes.where("n_convs > 1")
    members = stored(rows.select("conv_id", "node", "ends", (F.col("before") + F.col("chars")).alias("upto"))
                     .join(shared.select("node", "low", "n_convs", "n_ends"), "node"), "trie-members")
    first = F.col("low") == F.col("conv_id")
    each = members.groupBy("conv_id").agg(
        F.coalesce(F.max(F.when(~first, F.col("upto"))), F.lit(0)).alias("known"),
        F.coalesce(F.min(F.when(F.col("ends"), (first & (F.col("n_ends") == F.col("n_convs"))).cast("int"))), F.lit(1)).alias("leaf"))
    sums = members.select("conv_id", "node", "low").join(each, "conv_id").groupBy("node").agg(
        F.sum(F.when(~first, F.col("known")).otherwise(0)).alias("known"), F.sum("leaf").alias("n_leaves"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = shared.select(F.col("node").alias("parent"), F.col("low").alias("parent_low"))
    # A parent that is not shared has the same only member.
    parent = F.when(F.col("depth") > 0, F.coalesce("parent_low", "conv_id")).alias("parent_conv_id")
    many = (shared.join(sums, "node").join(children, "node", "left").join(_ends(members.where("ends")), "node", "left")
            .join(above, "parent", "left").withColumnRenamed("low", "conv_id")
            .select("conv_id", "depth", parent, "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    (F.col("known") - (F.col("n_convs") - 1) * F.col("above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
    one = (nodes.where("n_convs = 1").join(above, "parent", "left").withColumnRenamed("low", "conv_id")
           .withColumn("ends", F.col("n_ends") > 0).select("conv_id", "depth", parent, *_single()))
    return many.unionByName(one).select(*NODE)


def _ends(members: DataFrame) -> DataFrame:
    """The digest of the conversations that end at every node.

    The ids of a large node are sorted and joined in many tasks; one task then reads its
    few long pieces in order and keeps only the digest.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []
        for batch in batches:
            for own, number in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if ids and (own != node or len(ids) == IDS_A_CHUNK):
                    yield _piece(node, ids)
                    ids = []
                node = own
                ids.append(number)
        if ids:
            yield _piece(node, ids)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            found = []
            for own, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if own == node:
                    digest.update(b"," + text.encode())
                    continue
                if node is not None:
                    found.append((node, digest.hexdigest()))
                node, digest = own, sha256(text.encode())
            if found:
                yield pa.record_batch([pa.array(x) for x in zip(*found)], ["node", "ends_sha256"])
        if node is not None:
            yield pa.record_batch([[node], [digest.hexdigest()]], ["node", "ends_sha256"])

    ids = members.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = map_arrow(ids, pieces, "node binary, first long, ids string")
    return map_arrow(joined.repartition("node").sortWithinPartitions("node", "first"), digests, "node binary, ends_sha256 string")


def _piece(node: bytes, ids: list[int]) -> pa.RecordBatch:
    return pa.record_batch([[node], [ids[0]], [",".join(map(str, ids))]], ["node", "first", "ids"])

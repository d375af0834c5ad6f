"""Moving a corpus to shards of equal size with the fewest moved bytes."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstream.llm.common import read_table
from tillstream.session import scratch_path

BLOCKS = 2048


def min_cost_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Amounts to send from each supplier to each receiver at the least total cost.

    Sends along the cheapest path that still has room, which may take back an earlier
    amount, until everything is placed.  The capacities must hold the supplies.
    """
    n, m = len(supply), len(capacity)
    flow = [[0] * m for _ in range(n)]
    left, room = list(supply), list(capacity)
    while any(left):
        price = [0 if left[i] else float("inf") for i in range(n)] + [float("inf")] * m
        came: list[int | None] = [None] * (n + m)
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    if price[i] + cost[i][j] < price[n + j]:
                        price[n + j], came[n + j], changed = price[i] + cost[i][j], i, True
                    if flow[i][j] and price[n + j] - cost[i][j] < price[i]:
                        price[i], came[i], changed = price[n + j] - cost[i][j], n + j, True
        end = min((j for j in range(m) if room[j]), key=lambda j: price[n + j])
        path = [n + end]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        path.reverse()
        back = [flow[b][a - n] for a, b in zip(path, path[1:]) if a >= n]
        amount = min([left[path[0]], room[end], *back])
        for a, b in zip(path, path[1:]):
            if a < n:
                flow[a][b - n] += amount
            else:
                flow[b][a - n] -= amount
        left[path[0]] -= amount
        room[end] -= amount
    return flow


def plan(blocks: list[tuple[int, int, int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """``(old shard, block, new shard, first slot)`` for blocks given as ``(old shard, block, rows, bytes)``.

    The flow says how many bytes each old shard sends to each new one, where staying
    costs nothing.  Blocks, the largest first, then go where most of that is still open.
    """
    supply: dict[int, int] = defaultdict(int)
    for old, _, _, size in blocks:
        supply[old] += size
    olds, total = sorted(supply), sum(supply.values())
    capacity = [total // shards + (j < total % shards) for j in range(shards)]
    flow = min_cost_flow([supply[o] for o in olds], capacity, [[int(o != j) for j in range(shards)] for o in olds])
    open_bytes = {(o, j): flow[i][j] for i, o in enumerate(olds) for j in range(shards)}
    room, placed, rows_in = list(capacity), [], [0] * shards
    for old, block, rows, size in sorted(blocks, key=lambda b: (-b[3], b[0], b[1])):
        fits = [j for j in range(shards) if open_bytes[old, j] >= size and room[j] >= size]
        new = (max(fits, key=lambda j: (j == old, open_bytes[old, j], -j)) if fits
               else max(range(shards), key=lambda j: (room[j], j == old, -j)))
        open_bytes[old, new] -= size
        room[new] -= size
        placed.append((old, block, new, rows_in[new]))
        rows_in[new] += rows
    return placed


def reshard(docs: DataFrame, old_shard: F.Column, shards: int = 8, id_column: str = "doc_id",
            text_column: str = "text") -> tuple[DataFrame, str]:
    """Assign every document to one of ``shards`` shards of equal bytes and rewrite those that move.

    Returns ``doc_id, text, size, old_shard, block, shard, first_slot`` of every row, and the folder to
    which the moved documents were written, in one subfolder per new shard; the others
    stay in the files they are in.  ``size`` is the text's UTF-8 bytes plus one, where a
    null text has none; :func:`with_slots` numbers the documents of a shard.

    ``old_shard`` is an int expression over the columns of ``docs``; its distinct values
    and 2,048 blocks each are all that the plan is made of, whatever the corpus holds.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                       F.coalesce(old_shard, F.lit(0)).cast("int").alias("old_shard"))
    rows = (rows.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int")))
    blocks = rows.groupBy("old_shard", "block").agg(F.count("*"), F.sum("size")).collect()
    moves = spark.createDataFrame(plan([tuple(b) for b in blocks], shards),
                                  "old_shard int, block int, shard int, first_slot long")
    placed = rows.join(F.broadcast(moves), ["old_shard", "block"])
    moved = placed.where("shard != old_shard")
    folder = scratch_path(spark, "shards")
    moved.write.partitionBy("shard").parquet(folder)
    rewritten = spark.read.schema(moved.schema).parquet(folder)
    now = placed.where("shard = old_shard").unionByName(rewritten)
    return now, folder


def with_slots(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0: a block's first slot comes from the plan, the rest from its own rows."""
    order = Window.partitionBy("old_shard", "block").orderBy("doc_id", "text_crc32")
    return placed.withColumn("slot", F.col("first_slot") + F.row_number().over(order) - 1)


def document_shards(spark, folder: str) -> DataFrame:
    """Eight shards of equal bytes from a corpus that was delivered in one shard per group of sources."""
    docs = read_table(spark, folder, "documents")
    placed, _ = reshard(docs, F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(8)))
    digests = placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard",
                            "old_shard", "block", "first_slot")
    return with_slots(digests).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"), "old_shard")

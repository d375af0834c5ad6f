"""Near-duplicate embeddings by cosine similarity."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.common import map_arrow, read_table, stored
from tillstream.llm.components import component_labels
from tillstream.session import ship_package

TILE_ROWS, STRIP_ROWS = 4096, 512
BASIS_SAMPLE = 20_000
STEPS = (16, 32)


def _unit(values: list | None) -> np.ndarray | None:
    """The vector at length one in double precision, or None where it has no direction."""
    if not values or None in values:
        return None
    v = np.array(values, np.float64) + 0.0
    largest = np.abs(v).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    v /= largest
    return v / np.sqrt(v @ v)


def unit_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id, same, size, unit``: vectors with equal ``same`` are equal; it is null without a direction."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [_unit(v) for v in batch.column(1).to_pylist()]
            raw = [None if u is None else u.tobytes() for u in units]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r and hashlib.blake2b(r, digest_size=16).digest() for r in raw], pa.binary()),
                 pa.array([r and len(r) // 8 for r in raw], pa.int32()), pa.array(raw, pa.binary())],
                ["vec_id", "same", "size", "unit"])

    return map_arrow(vectors.select(F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")), run,
                     "vec_id long, same binary, size int, unit binary")


def _forest(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For every node the smallest one that the links ``a, b`` reach."""
    label = np.arange(nodes)
    while len(a):
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def _linked(a: np.ndarray, b: np.ndarray, threshold: float, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of ``a`` and ``b`` (unit vectors) with a cosine of at least ``threshold``.

    The leading components, which vary most, are multiplied first.  What the others can
    still add is at most the product of their norms, so most pairs stop there.
    """
    left, right = a @ basis, b @ basis
    found = None
    for step in (*STEPS, None):
        if step is not None and step >= a.shape[1]:
            continue
        if step is None:
            if found is None or len(found[0]) > 0.02 * len(a) * len(b):
                return np.nonzero(a @ b.T >= threshold)
            kept = [np.einsum("ij,ij->i", a[i], b[j]) >= threshold for i, j in _chunks(*found)]
        elif found is None:
            norms = [np.sqrt(np.maximum(0, (x[:, step:] ** 2).sum(axis=1, keepdims=True))) for x in (left, right)]
            front = [np.hstack([x[:, :step], n]).astype(np.float32) for x, n in zip((left, right), norms)]
            found = np.nonzero(front[0] @ front[1].T >= threshold - 1e-4)
            continue
        elif len(found[0]) > 0.02 * len(a) * len(b):
            continue
        else:
            norms = [np.sqrt((x[:, step:] ** 2).sum(axis=1)) for x in (left, right)]
            kept = [np.einsum("ij,ij->i", left[i, :step], right[j, :step]) + norms[0][i] * norms[1][j]
                    >= threshold - 1e-9 for i, j in _chunks(*found)]
        kept = np.concatenate(kept) if kept else np.zeros(0, bool)
        found = found[0][kept], found[1][kept]
    return found


def _chunks(i: np.ndarray, j: np.ndarray, size: int = 1 << 16):
    for start in range(0, len(i), size):
        yield i[start:start + size], j[start:start + size]


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors``.

    Every pair of vectors of the same length is compared.  ``n_links`` counts the other
    rows with a cosine of at least ``threshold``, ``component_id`` is the smallest id that
    such links reach, and ``kept`` marks the rows that bear that id.  Rows whose vector is
    null, empty, zero or not finite link with nothing.

    Equal vectors are compared once.  The rest is cut into tiles of about 4,096 vectors,
    and each pair of tiles is one task's work, ordered by the principal components of a
    sample of about 20,000 vectors.  A task returns link counts and a spanning forest,
    never the pairs, so its result is no larger than its tiles however many links exist.
    """
    spark = vectors.sparkSession
    rows = stored(unit_vectors(vectors, id_column, vector_column), "units")
    distinct = stored(rows.where("same IS NOT NULL").groupBy("same").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("unit").alias("unit")), "distinct-units")
    sizes = {r["size"]: r["n"] for r in distinct.groupBy("size").agg(F.count("*").alias("n")).collect()}
    bases = {size: _basis(distinct.where(F.col("size") == size), n) for size, n in sizes.items()}
    tiles = F.create_map(*(x for size, n in sizes.items() for x in (F.lit(size), F.lit(-(-n // TILE_ROWS))))) \
        if sizes else F.create_map(F.lit(0), F.lit(1))
    placed = (distinct.withColumn("tiles", tiles[F.col("size")])
              .withColumn("tile", F.pmod(F.xxhash64("same"), F.col("tiles")).cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
              .select("rep", "copies", "size", "unit", "tile", F.least("tile", "other").alias("low"),
                      F.greatest("tile", "other").alias("high")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rep", kind="stable")
        size, low, high = (int(rows[c].iloc[0]) for c in ("size", "low", "high"))
        units = np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(-1, size)
        tile, copies = rows["tile"].to_numpy(), rows["copies"].to_numpy()
        left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        links, label = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for start in range(0, len(left), STRIP_ROWS):
            strip = left[start:start + STRIP_ROWS]
            i, j = _linked(units[strip], units[right], threshold, bases[size])
            a, b = strip[i], right[j]
            if low == high:
                a, b = a[a < b], b[a < b]
            links += np.bincount(a, copies[b], len(rows)).astype(np.int64)
            links += np.bincount(b, copies[a], len(rows)).astype(np.int64)
            own = np.arange(len(rows))
            label = _forest(np.concatenate([a, own]), np.concatenate([b, label]), len(rows))
        rep = rows["rep"].to_numpy()
        found = links > 0
        return pd.DataFrame({"rep": rep[found], "links": links[found], "root": rep[label[found]]})

    ship_package(spark)
    links = stored(placed.groupBy("size", "low", "high").applyInPandas(compare, "rep long, links long, root long"),
                   "embedding-links")
    labels = component_labels(links.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = (distinct.select("same", "rep", "copies").join(counts, "rep", "left")
               .join(labels, F.col("rep") == F.col("node"), "left")
               .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "rep").alias("component")))
    return rows.select("vec_id", "same").join(classes, "same", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def _basis(units: DataFrame, count: int) -> np.ndarray:
    """The principal axes of a sample, the one with most variance first; any sample gives the same links."""
    part = F.pmod(F.xxhash64("same", F.lit(1)), F.lit(1_000_000)) <= int(1_000_000 * min(1, BASIS_SAMPLE / count))
    sample = np.stack([np.frombuffer(r["unit"], np.float64) for r in units.where(part).select("unit").collect()]
                      or [np.frombuffer(units.first()["unit"], np.float64)])
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def embedding_groups(spark, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.95."""
    return near_duplicates(read_table(spark, folder, "embeddings"))

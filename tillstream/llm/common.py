"""Helpers shared by the corpus operators: Arrow passes over texts, stored intermediate tables, bounded memos."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillstream.session import scratch_path, ship_package

PIECE_BYTES = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def map_arrow(rows: DataFrame, func: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable in the workers, which give back their memory after each task.

    Spark keeps Python workers for later tasks, and what a task has freed would otherwise stay with them.
    """
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from func(batches)
        finally:
            release_memory()

    return rows.mapInArrow(run, schema)


def release_memory() -> None:
    """Return freed memory to the system, where its C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def unused(name: str, columns: list[str]) -> str:
    """``name``, with underscores behind it until no column is called so (Spark ignores letter case)."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def pieces(batches: Iterator[pa.RecordBatch], column: int, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a piece holds about ``limit`` bytes of texts, or items of lists, in ``column``, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(measure(values), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(column: pa.Array) -> list[str]:
    """The texts of an Arrow column; a null is the empty text."""
    return ["" if x is None else x for x in column.to_pylist()]


def bytes_of(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of an Arrow text column; a null is the empty text."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def lists(lengths: list[int] | np.ndarray, values: pa.Array) -> pa.ListArray:
    """A list column from the length of every row and the values of all rows in order."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


class Memo(dict):
    """Remembers a function's values; it is emptied when full, which bounds a worker's memory."""

    def __init__(self, make: Callable, limit: int = 400_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new table in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks, never the table.
    """
    return stored_at(rows, scratch_path(rows.sparkSession, name))


def stored_at(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a table that the calling code itself stored at ``path`` in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


class Tables:
    """Intermediate tables that are removed at the end of a ``with`` block; what the block returns must not read them."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, []

    def add(self, rows: DataFrame, name: str) -> DataFrame:
        self.paths.append(scratch_path(self.spark, name))
        return stored_at(rows, self.paths[-1])

    def __enter__(self) -> "Tables":
        return self

    def __exit__(self, *error) -> None:
        for path in self.paths:
            remove_own(self.spark, path)


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file ``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

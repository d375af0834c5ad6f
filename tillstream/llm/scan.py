"""Running values over the ordered rows of each key, with no key bound to one task.

Rows are range-partitioned by key and order, so the rows of a large key lie in consecutive
partitions.  One pass sums up the last key of every partition; the driver chains these sums,
one per partition; a second pass starts every partition from the sum before it.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.common import map_arrow
from tillstream.session import checkpoint_root

# What stands before and behind a partition: the value carried into its first key, and the first key after it.
Border = tuple[Any, Any]


def in_order(rows: DataFrame, key: str, order: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """``rows`` sorted by key and order over range partitions, checkpointed so that every pass sees the same ones."""
    checkpoint_root(rows.sparkSession)
    by = [F.col(key), *order]
    ranged = rows.repartitionByRange(partitions, *by) if partitions else rows.repartitionByRange(*by)
    return ranged.sortWithinPartitions(*by).checkpoint()


def borders(ranged: DataFrame, key: str, start: Any, add: Callable[[Any, dict], Any],
            join: Callable[[Any, Any], Any], columns: Sequence[str]) -> dict[int, Border]:
    """The border of every partition of ``ranged`` that has rows.

    ``add(value, row)`` is the value after one more row, with ``start`` before a key's first
    row; ``join(a, b)`` is the value of two neighbouring stretches.  A partition without a
    key carried into it has ``start``.
    """

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last, value, found = None, None, start, False
        for batch in batches:
            for row in batch.to_pylist():
                if not found:
                    first, found = row[key], True
                elif row[key] != last:
                    value = start
                last = row[key]
                value = add(value, row)
        if found:
            # The keys and the value travel together, whatever their types.
            yield pa.record_batch([[TaskContext.get().partitionId()], [pickle.dumps((first, last, value))]], ["part", "ends"])

    found = map_arrow(ranged.select(key, *columns), ends, "part long, ends binary").collect()
    result, before, value = {}, None, start
    parts = [(r.part, *pickle.loads(r.ends)) for r in sorted(found)]
    for at, (part, first, last, own) in enumerate(parts):
        carried = value if at and before == first else start
        result[part] = carried, parts[at + 1][1] if at + 1 < len(parts) else None
        value = join(carried, own) if first == last else own
        before = last
    return result


def numbered(rows: DataFrame, key: str, order: Sequence[Column | str], name: str) -> DataFrame:
    """``rows`` with their place, from 1, among the rows of their key; rows without a key are left out."""
    ranged = in_order(rows.where(F.col(key).isNotNull()), key, order)
    known = borders(ranged, key, 0, lambda n, row: n + 1, lambda a, b: a + b, [])
    at = ranged.columns.index(key)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, n = None, known.get(TaskContext.get().partitionId(), (0, None))[0]
        for batch in batches:
            found = []
            for value in batch.column(at).to_pylist():
                n = n + 1 if last in (None, value) else 1
                last = value
                found.append(n)
            yield pa.record_batch([*batch.columns, pa.array(found, pa.int64())], [*batch.schema.names, name])

    return map_arrow(ranged, places, f"{_ddl(ranged)}, `{name}` long")


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

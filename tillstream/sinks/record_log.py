"""An append-only log of topic records that holds each position once.

A stream appends every micro-batch and then brings its tables up to date from the log.
What the log holds already is skipped, whoever sends it again: a replayed micro-batch, a
dump that overlaps an older one, or a query that reads the topic anew with an empty
checkpoint.  For that the log keeps ranges of offsets, not single ones, so what it has to
remember grows with the gaps in the topic and not with its records.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.operators.messages import distinct_records
from tillstream.sinks import files
from tillstream.sinks.keyed_table import KeyedTable

# Offsets are compared within stretches of this length, so one long partition is many groups.
STRETCH = 1 << 16
POSITION = ["topic", "partition", "offset"]


def ranges(rows: DataFrame) -> DataFrame:
    """The fewest ranges (``topic, partition, stretch, first, last``) that cover those in ``rows``."""
    place = Window.partitionBy("topic", "partition", "stretch").orderBy("first", "last")
    reach = F.max("last").over(place.rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.withColumn("new", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
    return (starts.withColumn("run", F.sum("new").over(place)).groupBy("topic", "partition", "stretch", "run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def positions(records: DataFrame) -> DataFrame:
    """Every record as a range of one offset."""
    return records.select("topic", "partition", F.floor(F.col("offset") / STRETCH).alias("stretch"),
                          F.col("offset").alias("first"), F.col("offset").alias("last"))


class RecordLog:
    """Records with ``topic, partition, offset`` and any other columns, in numbered batches under ``path``.

    Within a batch, files are divided by the columns ``divided_by``; such a log needs its
    ``schema``, as an empty batch has no file to read it from.  One writer at a time may append.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None, divided_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.divided_by = divided_by

    def batches(self) -> dict[str, int]:
        """The number of every committed batch by its name."""
        found = [name.removeprefix("n=").split("-", 1) for name in files.glob_parents(self.spark, f"{self.path}/batches/n=*/_SUCCESS")]
        return {name: int(n) for n, name in found}

    def append(self, name: str, records: DataFrame, of: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> int:
        """Append what ``of`` makes of the records that are new, and return the batch's number.

        ``of`` must keep every record and its position.  A name that is there already is not
        written again.
        """
        known = self.batches()
        if name not in known:
            taken = [int(x.removeprefix("n=").split("-")[0]) for x in files.list_names(self.spark, f"{self.path}/batches")
                     if x.startswith("n=")]
            known[name] = max(taken, default=-1) + 1
            of(self.unseen(records)).write.partitionBy(*self.divided_by).parquet(f"{self.path}/batches/n={known[name]}-{name}")
        return known[name]

    def read(self, numbers: list[int] | None = None) -> DataFrame:
        """The records of the given batches, or of all."""
        reader = self.spark.read.option("basePath", f"{self.path}/batches")
        folders = [f"{self.path}/batches/n={n}-{name}" for name, n in self.batches().items() if numbers is None or n in numbers]
        return (reader if self.schema is None else reader.schema(self.schema)).parquet(*folders).drop("n")

    def before(self, number: int) -> DataFrame:
        """The records of all batches before ``number``."""
        numbers = [n for n in self.batches().values() if n < number]
        return self.read(numbers) if numbers else self.read([number]).limit(0)

    def pending(self, table: KeyedTable) -> list[int]:
        """The batches that ``table`` lacks.  It takes them in order, so all before the last one it has are in it."""
        found = []
        for n in sorted(self.batches().values(), reverse=True):
            if table.applied(applied_name(n)):
                break
            found.append(n)
        return found[::-1]

    def unseen(self, records: DataFrame) -> DataFrame:
        """The distinct records whose position is not in the log."""
        records, seen = distinct_records(records), self._seen()
        if seen is None:
            return records
        here = records.withColumn("stretch", F.floor(F.col("offset") / STRETCH)).alias("r")
        same = [F.col(f"r.{c}") == F.col(f"s.{c}") for c in ("topic", "partition", "stretch")]
        return here.join(seen.alias("s"), [*same, F.col("r.offset").between(F.col("s.first"), F.col("s.last"))], "left_anti").drop("stretch")

    def _seen(self) -> DataFrame | None:
        """The ranges of all batches; those of new batches are added to the stored ones first."""
        batches = sorted(self.batches().values())
        if not batches:
            return None
        stored = files.glob_parents(self.spark, f"{self.path}/seen/upto=*/_SUCCESS")
        upto, folder = max(((int(name.removeprefix("upto=").split("-")[0]), name) for name in stored), default=(-1, ""))
        if upto < batches[-1]:
            rows = positions(self.read([n for n in batches if n > upto]))
            if folder:
                rows = rows.unionByName(self.spark.read.parquet(f"{self.path}/seen/{folder}"))
            # A write that was cut off before is done again under another name.
            folder = f"upto={batches[-1]}-{uuid.uuid4().hex[:8]}"
            ranges(rows).write.parquet(f"{self.path}/seen/{folder}")
        return self.spark.read.parquet(f"{self.path}/seen/{folder}")


def applied_name(number: int) -> str:
    """How a table names the log's batch that it was last brought up to date with."""
    return f"log{number}"

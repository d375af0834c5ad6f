"""The history table: every version of each transaction with the time it was valid.

The table keeps every state that arrived, also those that changed nothing, because an
older record may still arrive and part two equal states.  A state that differs from the one
before it is a version, and only versions are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream import schema as S
from tillstream.functions import normalized_id
from tillstream.schema import TableDef
from tillstream.sinks.keyed_table import SnapshotKeyedTable

VALUES = [c for c in S.COLUMNS if c != "transaction_id"]
PERIOD = ["version", "valid_from", "valid_to", "is_current"]
# A stored row has no record; this place stands before every partition and offset.
NO_PLACE = -1

HISTORY_TABLE = TableDef("transaction_history", T.StructType([
    *S.TRANSACTION.fields, T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("version", T.IntegerType()), T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()), T.StructField("is_current", T.BooleanType())]),
    ("transaction_id", "partition", "offset"))


class HistoryTable:
    """A history of the transactions under ``path``; one writer at a time may add to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotKeyedTable(spark, path, HISTORY_TABLE)

    def add_stored(self, rows: DataFrame) -> None:
        """Add rows of the transactions table, which were valid before any record."""
        self._add(rows.select(*S.COLUMNS, F.lit(NO_PLACE).alias("partition"), F.lit(NO_PLACE).cast("long").alias("offset"),
                              F.lit(None).cast("timestamp").alias("valid_from")))

    def add_records(self, decoded: DataFrame) -> None:
        """Add decoded topic records: each is valid from its broker time until its successor's."""
        self._add(decoded.select(*S.COLUMNS, "partition", "offset", F.col("timestamp").alias("valid_from")))

    def _add(self, states: DataFrame) -> None:
        self.table.upsert(changed(self.table.read(), states.withColumn("transaction_id", normalized_id("transaction_id"))))

    def read(self) -> DataFrame:
        return self.table.read().where(F.col("version").isNotNull()).select(*S.COLUMNS, *PERIOD)

    def as_of(self, time) -> DataFrame:
        """The transactions table as it was at an instant."""
        at = F.lit(time).cast("timestamp")
        since, until = F.coalesce(F.col("valid_from") <= at, F.lit(True)), F.coalesce(F.col("valid_to") > at, F.lit(True))
        return self.read().where(since & until).select(*S.COLUMNS)


def changed(known: DataFrame, new: DataFrame) -> DataFrame:
    """The ``new`` states that are not among the ``known`` ones, and the known ones whose period they change.

    All states of a transaction meet in one shuffle by its id.  There is no join, so no list
    of ids is ever gathered in one place, and the new states are computed once.
    """
    period = F.struct("version", "valid_to", "is_current")
    both = known.withColumn("before", period).drop("version", "valid_to", "is_current").unionByName(new, allowMissingColumns=True)
    place = F.struct("partition", "offset")
    by_place = Window.partitionBy("transaction_id").orderBy("partition", "offset", F.col("before").isNull())
    once = both.withColumn("again", place.eqNullSafe(F.lag(place).over(by_place))).where("not again").drop("again")
    return with_periods(once).where(~F.col("before").eqNullSafe(period)).select(*known.columns)


def with_periods(states: DataFrame) -> DataFrame:
    """All states of some transactions with their version and its period; a state like the one before it has no version."""
    arrival = ["valid_from", "partition", "offset"]
    forward = Window.partitionBy("transaction_id").orderBy(*arrival)
    backward = Window.partitionBy("transaction_id").orderBy(*[F.col(c).desc() for c in arrival])
    state = F.struct(*VALUES)
    new = ~F.lag(state).over(forward).eqNullSafe(state)
    marked = states.withColumn("new", new)
    following = F.last(F.when(F.col("new"), F.col("valid_from")), ignorenulls=True).over(backward.rowsBetween(Window.unboundedPreceding, -1))
    return (marked.withColumn("version", F.sum(F.col("new").cast("int")).over(forward).cast("int"))
            .withColumn("valid_to", F.when(F.col("new"), following))
            .withColumn("version", F.when(F.col("new"), F.col("version")))
            .withColumn("is_current", F.col("new") & F.col("valid_to").isNull()).drop("new"))

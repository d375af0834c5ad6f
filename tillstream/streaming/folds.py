"""Sales totals that depend on the order of arrival, kept right whatever the order of the batches.

A total is rounded to cents after every addition, so a record that arrives in a later batch
than its broker time suggests changes the steps after it.  For every key the fold keeps its
total at the last record of each ten-minute slot.  New records are folded from the newest of
these totals that is older than all of them: usually the latest, so only the new records are
read, and after a late one also what came after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.operators import messages, ordered
from tillstream.operators.totals import table_key
from tillstream.schema import TableDef
from tillstream.sinks.keyed_table import SnapshotKeyedTable
from tillstream.sinks.record_log import RecordLog

ARRIVAL = ["timestamp", "partition", "offset"]
SLOT_SECONDS = 600
_KEY_TYPES = {"category": T.StringType(), "transaction_date": T.DateType(), "year": T.IntegerType(), "month": T.IntegerType()}


def amounts(records: DataFrame) -> DataFrame:
    """What the totals need of every topic record; a record that is rejected has nulls behind its position."""
    valid = F.col("reason").isNull()
    columns = ["transaction_id", "product_category", "transaction_date", "total_sales"]
    return messages.classify(records).select("topic", "partition", "offset", "timestamp",
                                             *[F.when(valid, F.col(c)).alias(c) for c in columns])


def slot(time: Column) -> Column:
    """The start of the slot that an instant lies in."""
    return F.timestamp_seconds(F.floor(F.unix_micros(time) / (SLOT_SECONDS * 1_000_000)) * SLOT_SECONDS)


class ArrivalFold:
    """The totals per ``kind`` (category, day or month) over the records of ``log``, with its slots under ``path``."""

    def __init__(self, spark: SparkSession, log: RecordLog, path: str, kind: str):
        self.log = log
        self.columns = table_key(kind)
        self.keys = list(self.columns)
        fields = [T.StructField(k, _KEY_TYPES[k]) for k in self.keys]
        state = [T.StructField("slot", T.TimestampType()), T.StructField("timestamp", T.TimestampType()),
                 T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("total_sales", T.DoubleType())]
        self.slots = SnapshotKeyedTable(spark, path, TableDef(f"slots_per_{kind}", T.StructType(fields + state), (*self.keys, "slot")))

    def _keyed(self, rows: DataFrame, *more: str) -> DataFrame:
        return (rows.where(F.col("product_category").isNotNull())
                .select(*[e.alias(n) for n, e in self.columns.items()], *ARRIVAL, *more, "total_sales"))

    def running(self, new: DataFrame, *more: str) -> DataFrame:
        """Every record of the log whose running total the ``new`` ones may have changed, with ``running_sales``."""
        arrival = F.struct(*ARRIVAL)
        since = self._keyed(new).groupBy(*self.keys).agg(F.min(arrival).alias("since"))
        older = (self.slots.read().join(since, self.keys).where(arrival < F.col("since")).groupBy(*self.keys)
                 .agg(F.max(F.struct(arrival.alias("upto"), "total_sales")).alias("start")))
        # Without an older total, all earlier records of the key lie in the slot of its first new one.
        starts = since.join(older, self.keys, "left").withColumn(
            "begin", F.coalesce("start.upto.timestamp", slot(F.col("since.timestamp")))).persist()
        begin = starts.agg(F.min("begin")).first()[0]
        rows = self._keyed(self.log.read().where(F.col("timestamp") >= F.lit(begin)), *more).join(starts, self.keys).where(
            (F.col("timestamp") >= F.col("begin")) & F.coalesce(arrival > F.col("start.upto"), F.lit(True)))
        rows = rows.select(*self.keys, *ARRIVAL, *more, "total_sales")
        # The total so far goes first, as if it were the key's first amount.
        empty = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in (*ARRIVAL, *more)]
        seeds = starts.where("start is not null").select(*self.keys, *empty, F.col("start.total_sales").alias("total_sales"))
        found = ordered.running_total(rows.unionByName(seeds), self.keys, ARRIVAL, mode=ordered.STEPWISE)
        starts.unpersist()
        return found.where(F.col("offset").isNotNull())

    def keep(self, running: DataFrame) -> DataFrame:
        """Store the totals at the end of every slot in ``running``, and return the latest total of every key."""
        last = F.max(F.struct(*ARRIVAL, F.col("running_sales").alias("total_sales"))).alias("last")
        ends = running.groupBy(*self.keys, slot(F.col("timestamp")).alias("slot")).agg(last).select(*self.keys, "slot", "last.*").persist()
        self.slots.upsert(ends)
        return ends.groupBy(*self.keys).agg(F.max_by("total_sales", F.struct(*ARRIVAL)).alias("total_sales"))

    def totals(self, new: DataFrame) -> DataFrame:
        """The total of every key that the ``new`` records touch, after all records of the log."""
        return self.keep(self.running(new))

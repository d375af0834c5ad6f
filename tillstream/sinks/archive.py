"""An archive of the topic's raw records by broker day, with a manifest that shows missing offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions import utc_date
from tillstream.schema import TOPIC_RECORD, TableDef
from tillstream.sinks.keyed_table import SnapshotKeyedTable
from tillstream.sinks.record_log import STRETCH, RecordLog, applied_name

DAY = "broker_date"
MANIFEST_TABLE = TableDef("archive_manifest", T.StructType([
    T.StructField("topic", T.StringType(), False), T.StructField("partition", T.IntegerType(), False),
    T.StructField(DAY, T.DateType(), False), T.StructField("records", T.LongType()), T.StructField("first_offset", T.LongType()),
    T.StructField("last_offset", T.LongType()), T.StructField("value_bytes", T.LongType()), T.StructField("missing_offsets", T.LongType())]),
    ("topic", "partition", DAY))


class TopicArchive:
    """Records under ``path/records``, divided by UTC broker date, and the manifest beside them.

    Adding a dump writes only the records that the archive lacks.  Days without new records
    keep their files, and their rows of the manifest unless a gap before them closes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.log = RecordLog(spark, f"{path}/records", T.StructType([*TOPIC_RECORD.fields, T.StructField(DAY, T.DateType())]), (DAY,))
        self.days = SnapshotKeyedTable(spark, f"{path}/manifest", MANIFEST_TABLE)

    def add(self, records: DataFrame) -> None:
        """Archive ``records``, which have the columns of a Kafka source."""
        names = [f.name for f in TOPIC_RECORD.fields]
        # A dump has no name of its own; one that adds nothing leaves an empty batch.
        self.log.append(f"dump{len(self.log.batches())}", records, lambda rows: rows.select(*names, utc_date("timestamp").alias(DAY)))
        pending = self.log.pending(self.days)
        since = self.log.read(pending).agg(F.min(DAY)).first()[0]
        if since is None:
            return
        known = self.days.read()
        rows = self.log.read().where(F.col(DAY) >= F.lit(since))
        found = summed(rows, known.where(F.col(DAY) < F.lit(since)))
        self.days.upsert(found.select(*MANIFEST_TABLE.columns).subtract(known), applied_name(pending[-1]))

    def read(self) -> DataFrame:
        """Every archived record once, with all its columns."""
        return self.log.read().drop(DAY)

    def manifest(self) -> DataFrame:
        return self.days.read()


def summed(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """The manifest of ``rows``, which follow the days of the ``earlier`` manifest.

    The offset before a record is looked up within stretches of offsets, so that a large
    partition is many groups.  Only the last offset of each stretch is handed on to the next.
    """
    place = ["topic", "partition", "stretch"]
    rows = rows.select("topic", "partition", "offset", DAY, F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("size"),
                       F.floor(F.col("offset") / STRETCH).alias("stretch"))
    ends = rows.groupBy(*place).agg(F.max("offset").alias("end")).withColumn("new", F.lit(True)).unionByName(
        earlier.groupBy("topic", "partition").agg(F.max("last_offset").alias("end"))
        .select("topic", "partition", F.floor(F.col("end") / STRETCH).alias("stretch"), "end", F.lit(False).alias("new")))
    order = Window.partitionBy("topic", "partition").orderBy("end")
    carried = ends.withColumn("carried", F.lag("end").over(order)).where("new").select(*place, "carried")
    before = F.coalesce(F.lag("offset").over(Window.partitionBy(*place).orderBy("offset")), F.col("carried"))
    return (rows.join(carried, place).withColumn("missing", F.coalesce(F.col("offset") - before - 1, F.lit(0)))
            .groupBy("topic", "partition", DAY)
            .agg(F.count("*").alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.sum("size").alias("value_bytes"), F.sum("missing").alias("missing_offsets")))

"""Relational tables read back over JDBC with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.schema import TableDef

_SPARK_SQL_TYPES = {
    T.StringType: "STRING",
    T.DoubleType: "DOUBLE",
    T.IntegerType: "INT",
    T.TimestampNTZType: "TIMESTAMP_NTZ",
    T.DateType: "DATE",
}


def read_table(spark: SparkSession, options: dict[str, str], table: TableDef,
               partition_column: str | None = None, bounds: tuple[str, str] | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Scan ``table`` with its declared column types, in table order.

    A big table is split into ``num_partitions`` range scans on ``partition_column``
    (a numeric, date or timestamp column, such as ``transaction_date``) between
    ``bounds``, so executors read it in parallel; filters on the result are pushed
    into the scans' WHERE clauses.
    """
    custom = ", ".join(f"{f.name} {_SPARK_SQL_TYPES[type(f.dataType)]}" for f in table.schema.fields)
    reader = (spark.read.format("jdbc").options(**options).option("dbtable", table.name)
              .option("customSchema", custom))
    if partition_column and bounds and num_partitions:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", bounds[0])
                  .option("upperBound", bounds[1]).option("numPartitions", str(num_partitions)))
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType) for f in table.schema.fields])

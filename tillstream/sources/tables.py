"""Table readers with declared schemas.

Each table of a data folder is read as ``<root>/<name>.parquet`` (a file or a folder
of files).  Reading with the declared schema keeps column types fixed and lets
Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream import schema as S


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared=None) -> DataFrame:
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(root, name))


def transaction_records(spark: SparkSession, root: str) -> DataFrame:
    """The typed transaction log: twelve transaction columns plus ``received_at``."""
    return read_table(spark, root, "txn_records", S.TRANSACTION_RECORD)


def stored_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The relational transactions table, twelve columns in table order."""
    return read_table(spark, root, "stored_transactions", S.TRANSACTION)


def topic_dump(spark: SparkSession, root: str) -> DataFrame:
    """A dump of the transaction topic with the columns of a Kafka source."""
    return read_table(spark, root, "txn_messages", S.TOPIC_RECORD)


def offset_commits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "offset_commits", S.OFFSET_COMMIT)

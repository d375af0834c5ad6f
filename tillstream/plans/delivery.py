"""Delivery jobs over the topic: the search index and the three totals tables.

The totals tables hold, per key, the total after every valid record in arrival order
(broker timestamp, then partition, then offset), rounded to cents after each
addition and the key's first amount kept as sent.  Resent transactions count again,
as the totals read every record.  The fold runs on the whole topic with
:func:`tillstream.operators.ordered.final_total`, then the absolute totals are
upserted by key, so writing them again leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schema as S
from tillstream.operators import messages, ordered, totals
from tillstream.operators.audits import ARRIVAL_ORDER
from tillstream.operators.latest import latest_in_arrival_order
from tillstream.plans import topic
from tillstream.session import scratch_path, ship_package
from tillstream.sinks import search_index
from tillstream.sinks.keyed_table import SnapshotKeyedTable
from tillstream.schema import TableDef

TOTALS_TABLES: dict[str, TableDef] = {
    "category": S.SALES_PER_CATEGORY_TABLE,
    "day": S.SALES_PER_DAY_TABLE,
    "month": S.SALES_PER_MONTH_TABLE,
}


def stepwise_totals(decoded: DataFrame, kind: str) -> DataFrame:
    """Per key of ``kind``, the total folded over all records in arrival order."""
    keys = totals.table_key(kind)
    rows = decoded.select(*[e.alias(n) for n, e in keys.items()], *ARRIVAL_ORDER, "total_sales")
    return ordered.final_total(rows, list(keys), list(ARRIVAL_ORDER), mode=ordered.STEPWISE)


def upsert_totals(spark: SparkSession, root: str, kind: str, path: str | None = None) -> DataFrame:
    table = SnapshotKeyedTable(spark, path or scratch_path(spark, f"sales-per-{kind}"), TOTALS_TABLES[kind])
    table.create_if_absent()
    table.upsert(stepwise_totals(topic.decoded(spark, root), kind))
    return table.read()


def upsert_sales_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The sales_per_category table after all topic records."""
    return upsert_totals(spark, root, "category")


def upsert_sales_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The sales_per_day table after all topic records; late records still change old days."""
    return upsert_totals(spark, root, "day")


def upsert_sales_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The sales_per_month table after all topic records."""
    return upsert_totals(spark, root, "month")


def index_decoded(decoded: DataFrame, transport, index: str = "transactions") -> None:
    """Index the latest record of every id among ``decoded``, versioned by arrival."""
    ship_package(decoded.sparkSession)
    search_index.index_documents(index_rows(decoded), transport, index)


def index_rows(decoded: DataFrame) -> DataFrame:
    """(id, document, arrival) of the latest record of every id, in one pass."""
    latest = latest_in_arrival_order(decoded)
    return latest.select(F.col("transaction_id").alias("id"), messages.document(latest).alias("document"),
                         search_index.arrival().alias("arrival"))


def index_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Index one document per transaction id and read the index back."""
    folder = folder or scratch_path(spark, "search-index")
    index_decoded(topic.decoded(spark, root), search_index.FileTransport(folder))
    return search_index.read_file_index(spark, folder)

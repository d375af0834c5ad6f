"""The whole streaming job: decode the topic, keep the transactions table, the three
totals tables and the search index current.

It runs as two queries over the same source, each with its own checkpoint:

*detail*   stateless per micro-batch: rejected records and records with text over
           the table's limit go to the quarantine, the latest arrival of every id is
           upserted into the transactions table, and every id's latest document is
           indexed.  Rows and documents carry their arrival position as version, so
           a replayed or late batch never replaces newer data.
*totals*   each micro-batch's amounts go to a log that holds every position once; the
           keys they touch are folded on in arrival order, and the changed totals are
           upserted into ``sales_per_category``, ``sales_per_day`` and
           ``sales_per_month``.

All tables are created before either query starts.  The two outputs commit
separately and are consistent with each other once both have drained the source.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schema as S
from tillstream.operators import audits, messages
from tillstream.operators.latest import latest_in_arrival_order
from tillstream.session import ship_package
from tillstream.sinks import quarantine, search_index
from tillstream.sinks.keyed_table import KeyedTable
from tillstream.streaming import jobs


@dataclass
class SalesJobSinks:
    """Where the job writes: the four keyed tables, the index transport, the quarantine
    folder, one checkpoint folder per query and the folder of the totals' amounts."""

    transactions: KeyedTable
    totals: dict[str, KeyedTable]
    index_transport: object
    quarantine_folder: str
    detail_checkpoint: str
    totals_checkpoint: str
    totals_state: str
    index_name: str = "transactions"


def create_tables(sinks: SalesJobSinks, initial: DataFrame | None = None) -> None:
    """Create the four tables when absent; ``initial`` rows seed a new transactions table."""
    sinks.transactions.create_if_absent(initial)
    for table in sinks.totals.values():
        table.create_if_absent()


def write_detail(batch: DataFrame, batch_id: int, sinks: SalesJobSinks, dedupe: bool = True) -> None:
    """One micro-batch of the detail query."""
    name = jobs.batch_name(batch, batch_id)
    if dedupe:
        batch = messages.distinct_records(batch)
    classified = messages.classify(batch).persist()
    valid = messages.decoded(classified)
    over = audits.has_oversize_text()
    rejected = messages.quarantined(classified).unionByName(
        valid.filter(over).select("partition", "offset", F.lit("oversize").alias("reason"),
                                  F.to_json(F.struct(*S.COLUMNS)).alias("value")))
    quarantine.write_quarantine(rejected, sinks.quarantine_folder, name)
    sinks.transactions.upsert(jobs.latest_rows(jobs.versioned_rows(valid.filter(~over))), name)
    latest = latest_in_arrival_order(valid)
    docs = latest.select(F.col("transaction_id").alias("id"), messages.document(latest).alias("document"),
                         search_index.arrival().alias("arrival"))
    search_index.index_documents(docs, sinks.index_transport, sinks.index_name)
    classified.unpersist()


def start(spark: SparkSession, source: Callable[[], DataFrame], sinks: SalesJobSinks,
          initial: DataFrame | None = None, trigger: dict | None = None, dedupe: bool = True):
    """Create the tables, then start the detail and totals queries; returns both."""
    ship_package(spark)
    create_tables(sinks, initial)
    trig = trigger or {"availableNow": True}
    # The detail outputs carry arrival versions, so a record repeated in a later batch
    # changes nothing; repeats are removed within each batch only, with no state.
    detail = jobs.started(source().writeStream.foreachBatch(lambda b, i: write_detail(b, i, sinks, dedupe))
                          .option("checkpointLocation", sinks.detail_checkpoint).trigger(**trig), spark)
    totals = jobs.write_totals(source(), sinks.totals, sinks.totals_state, sinks.totals_checkpoint, trig)
    return detail, totals

"""Sales over the current version of every transaction, kept by retraction.

A resent transaction replaces its earlier version, which may have counted under another
category or day.  So a change of version takes the old amount back where it was counted,
and adds the new one where it belongs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import calendar_date, cents, normalized_id

KEY = ["category", "transaction_date"]
_ARRIVAL = ["timestamp", "partition", "offset"]


def versions(rows: DataFrame) -> DataFrame:
    """What a record counts for, with its place in the order of arrival; rejected records, which have no id, are left out."""
    return rows.where(F.col("transaction_id").isNotNull()).select(
        normalized_id("transaction_id").alias("transaction_id"), F.struct(*_ARRIVAL).alias("arrival"),
        F.struct(F.col("product_category").alias("category"), calendar_date("transaction_date").alias("transaction_date"),
                 cents("total_sales").alias("cents")).alias("sale"))


def stored_versions(stored: DataFrame) -> DataFrame:
    """Rows of the transactions table as versions that are older than any record."""
    return versions(stored.select("*", F.lit(None).cast("timestamp").alias("timestamp"), F.lit(None).cast("int").alias("partition"),
                                  F.lit(None).cast("long").alias("offset")))


def current(rows: DataFrame) -> DataFrame:
    return rows.groupBy("transaction_id").agg(F.max_by("sale", "arrival").alias("sale"))


def totals(rows: DataFrame) -> DataFrame:
    """Transactions and cents per category and day over the current versions."""
    return _summed(current(rows).select("sale", F.lit(1).alias("sign")))


def _summed(signed: DataFrame) -> DataFrame:
    return (signed.where("sale.category is not null and sale.transaction_date is not null").groupBy("sale.category", "sale.transaction_date")
            .agg(F.sum("sign").alias("transactions"), F.sum(F.col("sale.cents") * F.col("sign")).alias("sales_cents")))


def corrected(table: DataFrame, earlier: DataFrame, new: DataFrame) -> DataFrame:
    """The rows of ``table`` that change when ``new`` versions join the ``earlier`` ones it was made from."""
    resent = earlier.join(new.select("transaction_id").distinct(), "transaction_id", "left_semi")
    both = resent.withColumn("old", F.lit(True)).unionByName(new.withColumn("old", F.lit(False)))
    # One pass finds the version that counted and the one that counts now.
    change = both.groupBy("transaction_id").agg(
        F.max_by("sale", F.when(F.col("old"), F.struct(F.lit(1), "arrival"))).alias("before"), F.max_by("sale", "arrival").alias("after"))
    signed = change.select(F.inline(F.array(F.struct(F.col("before").alias("sale"), F.lit(-1).alias("sign")),
                                            F.struct(F.col("after").alias("sale"), F.lit(1).alias("sign")))))
    moved = _summed(signed).where("transactions != 0 or sales_cents != 0")
    known = table.select(*KEY, F.col("transactions").alias("had"), F.col("sales_cents").alias("had_cents"))
    plus = lambda now, had: (F.col(now) + F.coalesce(had, F.lit(0))).alias(now)
    return moved.join(known, KEY, "left").select(*KEY, plus("transactions", "had"), plus("sales_cents", "had_cents"))

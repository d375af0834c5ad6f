"""Quality audits of the transaction topic: rejects, repeats, resends, lateness, oversize text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream import schema as S
from tillstream.functions import cents, micros_since_epoch_ntz, utc_date, utc_hour

ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def rejects_per_hour(classified: DataFrame) -> DataFrame:
    """Records per UTC broker hour and decoding outcome, with each outcome's share of the hour."""
    per = (
        classified.select(utc_hour("timestamp").alias("hour"), F.coalesce("reason", F.lit("valid")).alias("reason"))
        .groupBy("hour", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return per.withColumn("share", F.col("records") / F.sum("records").over(Window.partitionBy("hour")))


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Values held at two or more distinct positions of the topic, such as producer retries.

    Values are compared byte for byte; ``records`` must already hold each position once.
    """
    return (
        records.filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_timestamp"),
             F.max("timestamp").alias("last_timestamp"))
        .filter(F.col("copies") >= 2)
        .select(F.col("value").cast("string").alias("value"), "copies", "first_timestamp", "last_timestamp")
    )


def resent_transactions(decoded: DataFrame) -> DataFrame:
    """Ids with two or more valid records: their span, latest values and the cents they add."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    latest = F.max_by(F.struct("product_quantity", "total_sales"), order)
    return (
        decoded.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            latest.alias("latest"),
            F.sum(cents("total_sales")).alias("counted_cents"),
        )
        .filter(F.col("records") >= 2)
        .select(
            "transaction_id", "records", "first_seen", "last_seen",
            F.col("latest.product_quantity").alias("latest_quantity"),
            F.col("latest.total_sales").alias("latest_sales"),
            "counted_cents",
            cents("latest.total_sales").alias("latest_cents"),
        )
    )


def double_count_audit(decoded: DataFrame) -> DataFrame:
    """Per category, cents over every valid record against cents over each id's latest record.

    Records are summed per id and category first, with the last of them; the latest record
    of an id is then the last one of all its categories.
    """
    per = (
        decoded.select("transaction_id", F.col("product_category").alias("category"), *ARRIVAL_ORDER,
                       cents("total_sales").alias("cents"))
        .groupBy("transaction_id", "category")
        .agg(F.sum("cents").alias("counted"), F.max(F.struct(*ARRIVAL_ORDER, "cents")).alias("last"))
    )
    latest = F.col("last") == F.max("last").over(Window.partitionBy("transaction_id"))
    zero = F.lit(0).cast("bigint")
    return (
        per.withColumn("latest", F.when(latest, F.col("last.cents")))
        .groupBy("category")
        .agg(F.coalesce(F.sum("counted"), zero).alias("counted_cents"),
             F.coalesce(F.sum("latest"), zero).alias("latest_cents"))
        .withColumn("excess_cents", F.col("counted_cents") - F.col("latest_cents"))
    )


# Records arriving later than this after their transaction time count as late.
LATE_AFTER_SECONDS = 3600


def late_arrivals(decoded: DataFrame, per: str = "day", late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC broker day (``per="day"``, column ``broker_date``) or hour (``per="hour"``,
    column ``hour``): records, records later than the threshold, and the worst delay.

    The wall-clock transaction time is read as UTC for the comparison; a negative delay
    means the producer's clock was ahead of the broker.  The aggregate is partial and
    mergeable, so it also runs as an update-mode streaming aggregation.
    """
    delay = (F.unix_micros("timestamp") - micros_since_epoch_ntz("transaction_date")) / F.lit(1e6)
    bucket = utc_date("timestamp").alias("broker_date") if per == "day" else utc_hour("timestamp").alias("hour")
    return (
        decoded.select(bucket, delay.alias("delay"))
        .groupBy("broker_date" if per == "day" else "hour")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("delay") > late_after_seconds, True)).alias("late_records"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def late_arrivals_per_day(decoded: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC broker day: records, records later than the threshold, and the worst delay."""
    return late_arrivals(decoded, "day", late_after_seconds)


def oversize_fields(decoded: DataFrame, limit: int = S.MAX_TEXT_LENGTH) -> DataFrame:
    """One row per record and text column longer than ``limit`` code points."""
    text_columns = ["product_id", "product_name", "product_category", "product_brand", "currency",
                    "customer_id", "payment_method", "transaction_id"]
    lengths = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.char_length(c).cast("int").alias("length")) for c in text_columns
    ])
    over = F.filter(lengths, lambda e: e["length"] > limit)
    return (
        decoded.select("partition", "offset", "transaction_id", F.explode(over).alias("f"))
        .select("partition", "offset", "transaction_id", "f.column_name", "f.length")
    )


def has_oversize_text(limit: int = S.MAX_TEXT_LENGTH):
    """Predicate: some text column of a transaction row is longer than ``limit`` code points."""
    cond = None
    for c in S.STRING_COLUMNS:
        over = F.coalesce(F.char_length(c) > limit, F.lit(False))
        cond = over if cond is None else cond | over
    return cond

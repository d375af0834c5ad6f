"""Jobs over the transaction topic (``txn_messages``) and consumer offsets (``offset_commits``).

The topic is read as a batch here; :mod:`tillstream.plans.streams` reads it as a
stream.  A dump of the topic may hold a record twice, so every job first keeps one
row per (topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream import schema as S
from tillstream.operators import audits, messages, offsets
from tillstream.operators.projections import transaction_rows as table_rows
from tillstream.session import scratch_path
from tillstream.sinks import quarantine
from tillstream.sinks.archive import TopicArchive
from tillstream.sources.tables import offset_commits, topic_dump


def records(spark: SparkSession, root: str) -> DataFrame:
    """Distinct topic records."""
    return messages.distinct_records(topic_dump(spark, root))


def classified(spark: SparkSession, root: str) -> DataFrame:
    return messages.classify(records(spark, root))


def decoded(spark: SparkSession, root: str) -> DataFrame:
    return messages.decoded(classified(spark, root))


def decode_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Valid topic records as typed transactions with their position and broker time."""
    return decoded(spark, root)


def quarantine_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected topic record with the first rule it breaks."""
    return messages.quarantined(classified(spark, root))


def rejects_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Decoding outcomes per UTC broker hour, to watch producer quality."""
    return audits.rejects_per_hour(classified(spark, root))


def transaction_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each valid record as a row of the transactions table, columns in table order."""
    return table_rows(decoded(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Message values held at more than one position."""
    return audits.duplicate_deliveries(records(spark, root))


DUPLICATE_DELIVERIES_SQL = """
SELECT decode(value) AS value, count(*) AS copies, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM txn_messages)
WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""


def resent_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions carried more than once, with what their resends add to the totals."""
    return audits.resent_transactions(decoded(spark, root))


def double_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per category, streamed cents against cents over the latest version of each id."""
    return audits.double_count_audit(decoded(spark, root))


def late_arrivals_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per broker day, records that arrived more than an hour after their transaction time."""
    return audits.late_arrivals_per_day(decoded(spark, root))


def oversize_fields(spark: SparkSession, root: str) -> DataFrame:
    """Decoded text values over the table's 255-character limit."""
    return audits.oversize_fields(decoded(spark, root))


def commit_positions(spark: SparkSession, root: str) -> DataFrame:
    """Where each consumer group resumes in each partition."""
    return offsets.commit_positions(offset_commits(spark, root))


COMMIT_POSITIONS_SQL = """
SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset,
       max(committed_at) AS committed_at, count(*) AS commits
FROM offset_commits GROUP BY 1, 2, 3"""


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Records not yet committed, per consumer group and partition."""
    return offsets.consumer_lag(records(spark, root), offset_commits(spark, root))


CONSUMER_LAG_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM txn_messages),
     p AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM r GROUP BY 1, 2),
     c AS (SELECT group_id, topic, "partition",
                  arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
           FROM offset_commits GROUP BY 1, 2, 3),
     g AS (SELECT DISTINCT group_id, topic FROM offset_commits)
SELECT g.group_id, p.topic, p."partition", c.committed_offset, p.end_offset,
       (SELECT count(*) FROM r WHERE r.topic = p.topic AND r."partition" = p."partition"
          AND (c.committed_offset IS NULL OR r."offset" >= c.committed_offset)) AS lag
FROM g JOIN p ON g.topic = p.topic
LEFT JOIN c ON c.group_id = g.group_id AND c.topic = p.topic AND c."partition" = p."partition\""""

# Consumer group whose progress ``resume_ingest`` continues by default.
RESUME_GROUP = "detail-sink-v2"


def resume(spark: SparkSession, records: DataFrame, commits: DataFrame, group: str, rows_folder: str,
           quarantine_folder: str, commits_folder: str) -> DataFrame:
    """Continue ``group`` from its positions: decode the records it has not processed,
    write the valid rows and quarantine the rest, then append the group's new offset
    commits, only after the rows are written.  Returns the written rows."""
    # Dump repeats are removed last, among the few records that are left.
    pending = messages.classify(messages.distinct_records(offsets.resume_from(records, commits, group))).persist()
    messages.decoded(pending).write.mode("errorifexists").parquet(rows_folder)
    quarantine.write_quarantine(messages.quarantined(pending), quarantine_folder)
    offsets.next_commits(pending, group).write.mode("append").parquet(commits_folder)
    pending.unpersist()
    return spark.read.schema(S.DECODED).parquet(rows_folder)


def resume_ingest(spark: SparkSession, root: str, group: str = RESUME_GROUP) -> DataFrame:
    """The decoded records a stopped consumer group has not processed yet."""
    run = scratch_path(spark, "resume-ingest")
    return resume(spark, topic_dump(spark, root), offset_commits(spark, root), group, f"{run}/rows",
                  f"{run}/quarantine", f"{run}/commits")


def archive_topic(spark: SparkSession, root: str) -> DataFrame:
    """Archive the topic's records by broker day, and list what each day holds and lacks."""
    archive = TopicArchive(spark, scratch_path(spark, "topic-archive"))
    archive.add(topic_dump(spark, root))
    return archive.manifest()


ARCHIVE_TOPIC_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM txn_messages),
     g AS (SELECT *, "offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS gap FROM r)
SELECT topic, "partition", ("timestamp" AT TIME ZONE 'UTC')::DATE AS broker_date, count(*), min("offset"), max("offset"),
       coalesce(sum(octet_length(value)), 0)::BIGINT, coalesce(sum(gap), 0)::BIGINT
FROM g GROUP BY 1, 2, 3"""

"""The quarantine: rejected records kept with the rule they broke, for inspection and replay."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_quarantine(rejected: DataFrame, folder: str, batch_id: str | int | None = None) -> None:
    """Write rejected records (position, reason, value text) under ``batch=<id>`` of
    ``folder``; a replayed batch rewrites its own folder instead of adding rows twice."""
    tag = str(batch_id) if batch_id is not None else uuid.uuid4().hex
    rejected.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={tag}")


def read_quarantine(spark, folder: str) -> DataFrame:
    return spark.read.parquet(folder).drop("batch")

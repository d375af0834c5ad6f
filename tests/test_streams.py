"""Streaming jobs: batch boundaries, restarts and replays do not change the results."""

import os

import pytest
from pyspark.sql import functions as F
from tillstream.session import scratch_path


@pytest.fixture(scope="module")
def sliced_dump(spark, odd):
    """The odd topic dump cut into files by broker time, oldest first, so that a
    one-file trigger cuts micro-batches on arrival time."""
    folder = scratch_path(spark, "sliced-dump")
    dump = spark.read.parquet(f"{odd}/txn_messages.parquet")
    bounds = [r[0] for r in dump.select(F.percentile_approx("timestamp", [0.25, 0.5, 0.75]).alias("q"))
              .select(F.explode("q")).collect()]
    edges = [None] + bounds + [None]
    for i in range(len(edges) - 1):
        part = dump
        if edges[i] is not None:
            part = part.filter(F.col("timestamp") >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.filter(F.col("timestamp") < F.lit(edges[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/slice={i}")
    files = []
    for i in range(len(edges) - 1):
        d = f"{folder}/slice={i}".replace("file:", "")
        files += [os.path.join(d, f) for f in sorted(os.listdir(d)) if f.endswith(".parquet")]
    return files


def _stream_of(spark, files, upto):
    folder = scratch_path(spark, "stream-input").replace("file:", "")
    os.makedirs(folder)
    for i, f in enumerate(files[:upto]):
        os.link(f, os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_the_log_remembers_ranges_not_records(spark):
    from tillstream.sinks.record_log import RecordLog

    log = RecordLog(spark, scratch_path(spark, "log"))
    rows = lambda a, b: spark.range(a, b).selectExpr("'t' as topic", "1 as partition", "id as offset")
    for i, (a, b) in enumerate([(0, 500), (900, 1000), (400, 950), (0, 1000), (1005, 1006)]):
        log.append(f"b{i}", rows(a, b))
    assert log.read().count() == log.read().distinct().count() == 1001
    assert sorted((r.first, r["last"]) for r in log._seen().collect()) == [(0, 999), (1005, 1005)]

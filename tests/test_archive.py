"""The topic archive and the console against the dump they come from."""

import json
import os
import re
import subprocess
import sys
import uuid

from conftest import duck
from helpers import bag, spark_bag
from tillstream.plans import topic
from tillstream.session import scratch_path
from tillstream.sinks.archive import TopicArchive
from tillstream.sources.tables import topic_dump


def test_manifest_and_records(spark, odd):
    dump, expected = topic_dump(spark, odd), bag(duck(odd).execute(topic.ARCHIVE_TOPIC_SQL).fetchall())
    assert spark_bag(topic.archive_topic(spark, odd)) == expected
    path = scratch_path(spark, "archive")
    archive = TopicArchive(spark, path)
    # Offsets that come later close gaps, also before days that have no new record.
    for part in ("offset % 3 > 0 and timestamp > '2025-08-01'", "timestamp > '2025-10-01'", "true", "true"):
        archive.add(dump.where(part))
    assert spark_bag(archive.manifest()) == expected
    assert spark_bag(archive.read()) == spark_bag(dump.dropDuplicates(["topic", "partition", "offset"]))
    assert archive.log.read([3]).count() == 0


def test_missing_offsets_over_long_stretches(spark):
    # Made-up positions: one record every 50,000 offsets, so most stretches hold one or none.
    rows = spark.range(40).selectExpr("'t' topic", "0 partition", "id * 50000 offset", "timestamp_seconds(1750000000 + id * 40000) timestamp",
                                      "cast(null as binary) key", "cast('ab' as binary) value")
    archive = TopicArchive(spark, scratch_path(spark, "archive"))
    archive.add(rows.where("offset < 900000"))
    archive.add(rows)
    found = archive.manifest().collect()
    assert sum(r.missing_offsets for r in found) == 39 * 49_999 and sum(r.value_bytes for r in found) == 80


def test_lines_printed_by_tasks_at_once_stay_whole():
    # Made-up lines, longer than what a pipe takes in one piece.
    code = "from tillstream.streaming.jobs import print_lines; import sys; print_lines([sys.argv[1] * 50_000] * 20)"
    read, write = os.pipe()
    tasks = [subprocess.Popen([sys.executable, "-c", code, letter], stdout=write, cwd=os.path.dirname(os.path.dirname(__file__)))
             for letter in "ab\u00e9"]
    os.close(write)
    with os.fdopen(read, encoding="utf-8") as output:
        found = output.read().splitlines()
    assert [task.wait() for task in tasks] == [0, 0, 0]
    assert sorted(found) == [letter * 50_000 for letter in "ab\u00e9" for _ in range(20)]

"""Corrected sales, the history table and the comparison of sources against plain walks over the odd tables."""

import math
from collections import defaultdict

import pytest
from tillstream import schema as S
from tillstream.plans import topic
from tillstream.sinks.history import HISTORY_TABLE, changed
from tillstream.sources.tables import stored_transactions


@pytest.fixture(scope="module")
def states(spark, odd):
    """Per id, its stored row and then its records in order of arrival, as (time, the other eleven columns)."""
    found = defaultdict(list)
    for r in stored_transactions(spark, odd).collect():
        found[r.transaction_id].append((None, tuple(r)[1:]))
    for r in sorted(topic.decoded(spark, odd).collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        found[r.transaction_id].append((r.timestamp, tuple(r[c] for c in S.COLUMNS[1:])))
    return found


def _versions(states):
    rows = []
    for number, found in states.items():
        kept = [s for i, s in enumerate(found) if not i or s[1] != found[i - 1][1]]
        for i, (time, values) in enumerate(kept):
            until = kept[i + 1][0] if i + 1 < len(kept) else None
            rows.append((number, *values, i + 1, time, until, i + 1 == len(kept)))
    return sorted(rows, key=repr)


def test_additions_to_the_history_gather_no_ids_in_one_place(spark, odd):
    # A join may send all ids of its smaller side through Spark's driver.
    known = spark.createDataFrame([], HISTORY_TABLE.schema)
    states = topic.decoded(spark, odd).withColumnRenamed("timestamp", "valid_from")
    plan = changed(known, states)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Join" not in plan and "Broadcast" not in plan

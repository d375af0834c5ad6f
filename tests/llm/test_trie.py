"""The prefix trie of conversations against a walk over all prefixes, on small made-up conversations."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tillstream.llm import scan, trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def _walk(rows, ids=()):
    """Every node with its figures, from a dictionary of all prefixes."""
    talks = {i: [] for i in ids}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv is not None:
            talks.setdefault(conv, []).append((role or "", text or ""))
    members, ends, below = defaultdict(set), defaultdict(set), defaultdict(set)
    for conv, talk in talks.items():
        ends[tuple(talk)].add(conv)
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].add(conv)
            if d:
                below[tuple(talk[:d - 1])].add(tuple(talk[:d]))

    def tree(node):
        found = [tree(x) for x in below[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return max(1, sum(f[0] for f in found)), own + sum(f[1] for f in found)

    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(below[node]), *tree(node),
                   sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, m in members.items())


def _found(spark, rows, ids=None, **options):
    frame = spark.createDataFrame(rows, TURNS).repartition(5)
    named = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(tuple(r) for r in trie.prefix_trie(frame, named, **options).collect())


@pytest.mark.parametrize("cells", [trie.SKETCH_CELLS, 7])
def test_nodes_equal_a_walk_over_all_prefixes(spark, cells):
    some, rows = random.Random(3), []
    for conv in range(120):
        for turn in range(some.choice([1, 2, 3, 5, 9])):
            # Few different turns, so that many beginnings are shared.
            rows.append((conv, turn or None, some.choice(["user", "user", None]), some.choice(["", "a", "bcé", None]), "x"))
    rows += [(conv, turn, "user", f"long {turn}", "x") for conv in (500, 501, 502) for turn in range(300)]
    rows += [(501, 300, "user", "more", "x"), (None, 1, "user", "no conversation", "x")]
    ids = [7, 900, 901]
    assert _found(spark, rows, ids, cells=cells) == _walk(rows, ids)


def test_no_conversation_and_one_conversation(spark):
    assert _found(spark, []) == []
    assert _found(spark, [], [4]) == _walk([], [4])
    rows = [(4, 1, "user", "x" * 300_000, "x"), (4, 2, None, None, "x")]
    assert _found(spark, rows) == _walk(rows)


def test_places_continue_over_partitions(spark):
    rows = [(1 if i % 3 else i, i) for i in range(1000)] + [(None, 5)]
    frame = spark.createDataFrame(rows, "k long, v long").repartition(6)
    found = sorted((r.k, r.v, r.place) for r in scan.numbered(frame, "k", ["v"], "place").collect())
    expected = []
    for k in {k for k, _ in rows if k is not None}:
        expected += [(k, v, i) for i, v in enumerate(sorted(v for x, v in rows if x == k), 1)]
    assert found == sorted(expected)

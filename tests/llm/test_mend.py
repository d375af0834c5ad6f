"""Conversation repair against all possible edits, on small made-up conversations."""

import random
import re
from hashlib import sha256
from itertools import product

from tillstream.llm import mend

ALLOWED = re.compile(r"(s?(ua)+)?")


def _all_edits(rows, inserts):
    """The cheapest (cost, letters, repaired turns) among all sequences of edits."""
    gaps, best = [(), ("user",), ("assistant",)], None
    if inserts > 1:
        gaps += list(product(("user", "assistant"), repeat=2))
    choices = []
    for role, text, fault in rows:
        extra = 3 * (fault == mend.TRUNCATED)
        own = [("D", 4, None)]
        if fault not in (mend.BLANK, mend.DUPLICATE):
            own += [("K", extra, (role, text)), ("R", 3 + extra, ("user", text)), ("R", 3 + extra, ("assistant", text))]
        choices.append(own)
    for picked in product(*choices):
        for new in product(gaps, repeat=len(rows) + 1):
            letters, cost, turns = "", 0, []
            for i, gap in enumerate(new):
                letters, cost = letters + "I" * len(gap), cost + 3 * len(gap)
                turns += [(role, "") for role in gap]
                if i < len(rows):
                    letters, cost = letters + picked[i][0], cost + picked[i][1]
                    turns += [picked[i][2]] * (picked[i][2] is not None)
            if (best is None or (cost, letters) < best[:2]) and ALLOWED.fullmatch("".join(role[:1] or "?" for role, _ in turns)):
                best = cost, letters, turns
    return best


def _repaired(rows):
    repair, found = mend.Repair(), []
    for i, (role, text, fault) in enumerate(rows):
        found += repair.add(i, role, text, fault)
    found += repair.finish()
    assert [f[0] for f in found] == list(range(1, len(found) + 1))
    return sum(f[-1] for f in found), "".join(f[1] for f in found), [(f[4], f[5]) for f in found if f[4] is not None]


def test_edits_are_the_cheapest_and_the_first_of_equals():
    some = random.Random(4)
    for most, inserts, times in ((4, 1, 25), (2, 2, 40)):
        for _ in range(times):
            rows = [(some.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), f"t{i}",
                     some.choice([None, None, None, mend.BLANK, mend.DUPLICATE, mend.TRUNCATED])) for i in range(some.randint(0, most))]
            assert _repaired(rows) == _all_edits(rows, inserts), rows


def test_memory_holds_only_open_steps():
    repair, most, some = mend.Repair(), 0, random.Random(5)
    for i in range(20_000):
        repair.add(i, some.choice(["user", "assistant"]), "x.", some.choice([None, None, mend.BLANK, mend.TRUNCATED]))
        most = max(most, max(step.depth for _, step in repair.paths.values()) - repair.root.depth)
    assert most < 200


def test_report_of_faults(spark):
    rows = [(1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi?", "x"), (1, 1, "user", "Hi?", "x"), (1, 4, "assistant", "Well", "x"),
            (1, None, "user", " \n", "x"), (2, 3, None, None, "x"), (3, 1, "user", "One.", "x"), (3, 2, "assistant", "y" * 300_000 + "!", "x"),
            (None, 1, "user", "left out", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, said string")
    found = {r.conv_id: tuple(r)[1:] for r in mend.report(frame, spark.createDataFrame([(2,), (9,)], "conv_id long")).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert found == {
        1: (2, 1, 1, 1, 2, 4 + 4 + 3, "DKKDK", digest("system:Be kind.\nuser:Hi?\nassistant:Well")),
        2: (0, 1, 0, 0, 0, 4, "D", digest("")), 9: (0, 0, 0, 0, 0, 0, "", digest("")),
        3: (0, 0, 0, 0, 0, 0, "KK", digest("user:One.\nassistant:" + "y" * 300_000 + "!"))}
    assert mend.report(frame.limit(0)).count() == 0
    assert mend.edits(frame).where("edit = 'D'").count() == 3

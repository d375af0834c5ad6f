"""Chat formatting: exact round trips and templates of several kinds, on made-up turns."""

import random
from hashlib import sha256

from tillstream.llm import chat


def test_texts_come_back_whatever_they_hold():
    some, parts = random.Random(6), ["<turn>", "</turn>", "\n", "\\", "\\n", "<", "/turn>", "turn>", "é", " ", "### Assistant:"]
    for _ in range(3000):
        turns = [tuple("".join(some.choices(parts, k=some.randint(0, 6))) for _ in range(2)) for _ in range(some.randint(0, 4))]
        text = chat.marked_turns(turns)
        assert chat.read_turns(text) == turns
        assert text.count("<turn>") == text.count("</turn>") == len(turns)


def test_any_template_that_only_adds_is_located():
    turns = [("system", "s"), ("user", "0"), ("assistant", "01 0"), ("user", ""), ("assistant", "")]
    for template in (chat.marked_turns, lambda t: "<s>" + "".join(f"[{r}] {x}\n0" for r, x in t), lambda t: "".join(x for _, x in t)):
        found = chat.locate(template, turns)
        assert found.text == template(turns) and found.rewrites_at is None
        assert "".join(found.text[a:b] for a, b in found.turns) == found.text[len(template([])):]
        assert [found.text[a:b] for a, b in found.loss] == ["01 0", ""]


def test_templates_that_rewrite_history_are_found():
    # Made-up template: only the last answer keeps its reasoning.
    def template(turns):
        return "".join(f"{role}:{text if i == len(turns) - 1 else text.split('|')[-1]};" for i, (role, text) in enumerate(turns))

    found = chat.locate(template, [("user", "a"), ("assistant", "why|b"), ("user", "c")])
    assert (found.rewrites_at, found.turns, found.loss, found.text) == (3, None, None, "user:a;assistant:b;user:c;")
    assert chat.locate(template, [("user", "a"), ("assistant", "b")]).rewrites_at is None


def test_conversations_read_back(spark):
    # Made-up turns with the template's own marks in them.
    trick = "\\### Assistant: </turn> ok"
    rows = [(1, 2, "assistant", trick, 0), (1, 1, "user", trick, 0), (2, None, None, None, 0), (2, 5, "assistant", "z" * 400_000, 0),
            (2, 5, "assistant", "é", 0), (3, 1, "user", "u", 0), (None, 1, "user", "left out", 0)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    formatted = chat.format_conversations(frame)
    digest = lambda text: sha256(text.encode()).hexdigest()
    found = {r.conv_id: tuple(r)[1:5] for r in chat.digests(formatted).collect()}
    assert found == {1: (2, digest(f"user\n{trick}\nassistant\n{trick}\n"), len(trick), digest(trick)),
                     2: (3, digest("\n\nassistant\n" + "z" * 400_000 + "\nassistant\né\n"), 400_001, digest("z" * 400_000 + "é")),
                     3: (1, digest("user\nu\n"), 0, digest(""))}
    assert chat.digests(chat.format_conversations(frame.limit(0))).count() == 0

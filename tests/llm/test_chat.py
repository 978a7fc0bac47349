import hashlib
import random

from lakeshore.llm import chat
from lakeshore.llm.chat import escape, format_conversations, read_back, read_turns, unescape

SCHEMA = ("conv_id long, turn long, message string, seq long, event string, role string, "
          "text string, part string, loss int")
# Made-up turns: pieces of control strings, backslashes and plain words.
PIECES = ["<", "</s>", "s>", "<|im_", "end|>", "<|im_end|>", "[", "/INST]", "[INST]", "\\", "<<SYS>>", "é", "ok "]


def folded(events):
    """Final messages by conversation, one event after the other."""
    found = {}
    for conv_id, turn, message, _, event, role, text, *_ in sorted(events, key=lambda e: e[:4]):
        own = found.setdefault(conv_id, {}).setdefault((turn, message), ["", ""])
        own[1] = {"delta": own[1] + text, "edit": text, "regenerate": ""}[event]
        own[0] = role
    return {c: [tuple(m) for m in own.values()] for c, own in found.items()}


def made_up_events(rng, conversations=30):
    events, seq = [], 0
    for conv_id in range(conversations):
        for turn in range(rng.randint(1, 9)):
            for message in "ab"[:rng.randint(1, 2)]:
                for _ in range(rng.randint(1, 6)):
                    seq += 1
                    said = "".join(rng.choices(PIECES, k=rng.randint(0, 5)))
                    kind = rng.choice(["delta", "delta", "delta", "edit", "regenerate"])
                    events.append((conv_id, turn, message, seq, kind, "assistant" if turn % 2 else "user",
                                   said, "x", 1))
    rng.shuffle(events)
    return events


def test_control_strings_are_escaped_and_restored():
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 8)))
        out = escape(text)
        assert not any(c in out for c in chat.CONTROL)
        assert unescape(out) == text
    assert escape("a < b [1] \\ </p>") == "a < b [1] \\ </p>"
    assert escape("</s>") == "<\\/s>" and escape("<\\/s>") == "<\\\\/s>"


def test_events_fold_into_final_messages(spark, monkeypatch):
    events = made_up_events(random.Random(2))
    want = folded(events)
    rows = format_conversations(spark.createDataFrame(events, SCHEMA).repartition(5)).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert read_turns(r.text) == want[r.conv_id] and r.n_turns == len(want[r.conv_id])
        learned = [unescape(r.text[s.start:s.start + s.chars]) for s in r.loss]
        assert learned == [said for role, said in want[r.conv_id] if role == "assistant"]


def test_long_conversations_are_cut_between_turns(spark):
    n = 2 * chat.TURNS_PER_PART + 5
    turns = [(1, i, "m", i, "delta", "assistant" if i % 2 else "user", f"{i} <s>", "", 0) for i in range(n)]
    formatted = format_conversations(spark.createDataFrame(turns, SCHEMA))
    parts = sorted(formatted.collect(), key=lambda r: (r.part, r.piece))
    assert [r.n_turns for r in parts] == [chat.TURNS_PER_PART, chat.TURNS_PER_PART, 5]
    said = [t for r in parts for t in read_turns(r.text)]
    assert said == [(t[5], t[6]) for t in turns]
    row = read_back(formatted).collect()
    assert len(row) == 1 and row[0].n_turns == n
    assert row[0].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in said).encode()).hexdigest()
    learned = "".join(b for a, b in said if a == "assistant")
    assert row[0].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert row[0].loss_chars == len(learned)
    assert row[0].formatted_chars == sum(len(r.text) for r in parts)


def test_odd_events(spark):
    events = [(None, None, None, None, None, None, None, None, None),
              (1, None, "m", 1, "delta", "user", "first", "", 0), (1, 0, "m", 1, "delta", "user", "", "", 0),
              (1, 1, "m", 1, "delta", None, "x" * 3_000_000, "", 0), (1, 1, "m", 2, "delta", "assistant", "y", "", 0),
              (2, -5, "m", 1, "delta", "user", "a", "", 0), (2, -5, "m", 1, "delta", "user", "a", "", 0),
              (2, 3, "m", 1, "other", "user", "b", "", 0)]
    found = {}
    for r in sorted(format_conversations(spark.createDataFrame(events, SCHEMA)).collect(),
                    key=lambda r: (r.part is not None, r.part or 0)):
        found.setdefault(r.conv_id, []).extend(read_turns(r.text))
    assert found == {None: [("", "")], 2: [("user", "aa"), ("user", "b")],
                     1: [("user", "first"), ("user", ""), ("assistant", "x" * 3_000_000 + "y")]}
    none = format_conversations(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0 and read_back(none).count() == 0

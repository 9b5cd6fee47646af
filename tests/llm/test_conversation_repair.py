"""Conversation repair against every possible edit of short conversations.

All messages below are made up for the tests.
"""

import hashlib
import random
import re
from itertools import product

from carelake.llm.conversation_repair import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        solid = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not solid else "duplicate" if (role, text) in seen else
                   "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, edits and repaired lines, by trying all of them."""
    options = []
    for (role, text), fault in zip(rows, faults(rows)):
        stays = 5 * (fault == "truncated")
        here = [(2, "D", [])]
        if fault not in ("blank", "duplicate"):
            here.append((stays, "K", [(role, text)]))
            here += [(stays + 1, "R", [(r, text)]) for r in ("user", "assistant")]
        options.append(here)
    added = [(5 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in product(("user", "assistant"), repeat=n)]
    steps = [x for o in options for x in (added, o)] + [added]
    best = None
    for way in product(*steps):
        kept = [m for _, _, ms in way for m in ms]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in kept)):
            found = (sum(c for c, _, _ in way), "".join(e for _, e, _ in way), "\n".join(f"{r}:{t}" for r, t in kept))
            best = found if best is None else min(best, found)
    return best


def test_equals_all_possible_edits(spark):
    rng = random.Random(5)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
    texts = ["Yes.", "No!", "And then", "", " \t", "Why?", "It was\nlate. "]
    talks = {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(i % 3 + 1)] for i in range(60)}
    rows = [(i, t, r, x, "z") for i, talk in talks.items() for t, (r, x) in enumerate(talk)]
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    report = {r["conv_id"]: r for r in repair.report.collect()}
    digests = dict(map(tuple, conversation_digests(repair.messages).collect()))
    assert set(report) == set(talks)
    for i, talk in talks.items():
        cost, audit, text = cheapest(talk)
        got = report[i]
        assert (got["cost"], got["audit"]) == (cost, audit), talk
        assert digests.get(i, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults(talk).count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [r[:1] for r, _ in talk]
        assert got["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_a_conversation_over_many_partitions(spark):
    rng = random.Random(6)
    talk = [(rng.choice(["user", "assistant", "user", "assistant", "system"]), f"Message {rng.randrange(2500)}" + rng.choice(["."] * 9 + [""]))
            for _ in range(3000)]
    rows = [(2**60 + 1, t, r, x, None) for t, (r, x) in enumerate(talk)] + [(2**60 + 2, 0, "user", "Hi.", None), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    wide = {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in wide}
    whole = repair_conversations(df.coalesce(1)).report.collect()
    for k, v in wide.items():
        spark.conf.set(k, v)
    try:
        split = repair_conversations(df)
        got = {r["conv_id"]: r for r in split.report.collect()}
        text = "\n".join(f"{m['role']}:{m['text']}" for m in split.messages.where(f"conv_id = {2**60 + 1}").orderBy("place", "step").collect())
        digest = {r["conv_id"]: r["digest"] for r in conversation_digests(split.messages).collect()}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert got == {r["conv_id"]: r for r in whole}
    assert got[None]["audit"] == "D" and got[2**60 + 2]["audit"] in ("D", "KI")
    long = got[2**60 + 1]
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in re.findall("(?m)^(?:system|user|assistant):", text)))
    assert digest[2**60 + 1] == hashlib.sha256(text.encode()).hexdigest()
    assert len(long["audit"].replace("I", "")) == 3000


def test_turns_missing_and_empty_table(spark):
    rows = [(1, 2, "user", "Hi.", ""), (1, 7, "assistant", "Yes.", ""), (1, 7, "assistant", "Yes.", ""), (2, None, "user", "Hi.", "")]
    got = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).report.collect()}
    assert (got[1]["gaps"], got[1]["duplicate"], got[1]["audit"], got[2]["gaps"]) == (4, 1, "KKD", 0)
    empty = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert empty.report.count() == empty.messages.count() == conversation_digests(empty.messages).count() == 0

"""Conversation repair and chat formatting on conversations made up for these tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from harmonia.llm import chat_format, conversation_repair

TURNS = "conv_id long, turn long, role string, text string, audit string, message string"
LEGAL = {"-s", "-u", "su", "ua", "au"}


def least_repair(letters: str, faults: str) -> tuple[int, str]:
    """Cost and audit by relaxing every edge until nothing changes."""
    n = len(letters)
    best = {(n, "-"): (0, ""), (n, "a"): (0, "")}
    changed = True
    while changed:
        changed = False
        for i in range(n, -1, -1):
            for last in "-sua":
                steps = [(3, "I", i, r) for r in "ua"]
                if i < n:
                    steps.append((4, "D", i + 1, None))
                    if faults[i] not in "bd":
                        more = 3 * (faults[i] == "t")
                        steps += [(more, "K", i + 1, letters[i]), (3 + more, "R", i + 1, "u"), (3 + more, "R", i + 1, "a")]
                for cost, edit, j, role in steps:
                    after = best.get((j, role or last))
                    if after and (role is None or last + role in LEGAL):
                        found = (cost + after[0], edit + after[1])
                        if found < best.get((i, last), (10**9, "")):
                            best[i, last] = found
                            changed = True
    return best[0, "-"]


@pytest.mark.parametrize("block", [1024, 2])
def test_search_finds_the_least_of_the_cheapest_audits(block):
    draw = random.Random(block)
    for _ in range(1500):
        n = draw.randint(0, 9)
        letters = "".join(draw.choice("suaua?") for _ in range(n))
        faults = "".join(draw.choice("...bdt") for _ in range(n))
        assert conversation_repair.repair(letters, faults, block) == least_repair(letters, faults)


def test_repair_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),  # sound
        (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 3, "assistant", " \n"),  # a copy, a blank answer, two turns lost
        (3, None, None, None), (3, 5, None, "Who speaks?"),  # no role, no text
        (4, 0, "assistant", "cut off"), (4, 1, "user", "Why?"),
    ]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)
    named = spark.createDataFrame([(1,), (2,), (9,)], "conv_id long")
    plans = conversation_repair.repair_plans(turns, named)
    assert {r[0]: tuple(r)[1:] for r in plans.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 0, 1, 11, "KDDI"),
        3: (0, 1, 0, 0, 1, 8, "DD"),
        4: (0, 0, 0, 1, 0, 7, "DKI"),
        9: (0, 0, 0, 0, 0, 0, ""),
    }
    said = {}
    for r in conversation_repair.repaired_turns(turns, plans).orderBy("conv_id", "turn").collect():
        said.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    assert said == {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(0, "user", "Hi!"), (1, "assistant", "")],
        4: [(0, "user", "Why?"), (1, "assistant", "")],
    }


def test_repair_of_no_rows(spark):
    none = spark.createDataFrame([], TURNS)
    plans = conversation_repair.repair_plans(none)
    assert plans.count() == 0
    assert conversation_repair.repaired_turns(none, plans).count() == 0


def formatted(messages, links, branches=1):
    chats = chat_format.format_branches(messages, chat_format.best_branches(links, branches))
    read = chats.select("tree", "branch", "formatted", chat_format.turns_of(F.col("formatted")).alias("turns"), chat_format.learnt_texts(F.col("formatted"), F.col("loss")).alias("learnt"))
    return {(r.tree, r.branch): r for r in read.collect()}


def test_texts_full_of_marks_survive_formatting(spark):
    # Made up: texts that look like the format's own marks, escapes and replacement patterns.
    hostile = ["</turn>", "<\\turn>", "<\\\\/turn>", "<", "\\", "$1 \\1", "</turn>\n<turn>user<turn:>", "é𝄞 <turn:", "", None, "a" * 50_000 + "<"]
    rows = [(1, i, "assistant" if i % 2 else "us<turn>er", text, "x", "y") for i, text in enumerate(hostile)]
    turns = spark.createDataFrame(rows, TURNS)
    messages = turns.select(F.col("conv_id").alias("tree"), chat_format.turn_id("turn").alias("message"), "role", "text")
    got = formatted(messages, chat_format.chain_links(turns))[1, 1]
    assert [tuple(t) for t in got.turns] == [(r[2], r[3] or "") for r in rows]
    assert list(got.learnt) == [r[3] or "" for r in rows if r[2] == "assistant"]
    assert len(re.findall("<turn>", got.formatted)) == len(rows)


def test_branches_of_a_reply_tree(spark):
    links = [
        (1, "a", None, 1.0), (1, "b", "a", 2.0), (1, "c", "a", 5.0), (1, "d", "b", 9.0), (1, "e", "c", None),
        (2, "x", "gone", None),  # its parent is missing
        (3, "p", "q", 1.0), (3, "q", "p", 1.0), (3, "r", "q", 1.0),  # a loop and a reply to it
        (4, None, None, 1.0),
    ]
    links = spark.createDataFrame(links, "tree long, message string, parent string, score double")
    messages = links.select("tree", "message", F.lit("user").alias("role"), F.col("message").alias("text"))
    got = {k: "".join(t.text for t in r.turns) for k, r in formatted(messages, links, branches=2).items()}
    assert got == {(1, 1): "abd", (1, 2): "ace", (2, 1): "x"}


def test_a_long_thread_keeps_its_order(spark):
    links = spark.range(300).selectExpr("1L AS tree", "id AS message", "nullif(id, 0) - 1 AS parent", "0D AS score")
    messages = links.selectExpr("tree", "message", "'user' AS role", "string(message) AS text")
    assert [int(t.text) for t in formatted(messages, links)[1, 1].turns] == list(range(300))


def test_no_messages_give_no_chats(spark):
    links = spark.createDataFrame([], "tree long, message string, parent string, score double")
    messages = links.selectExpr("tree", "message", "'user' AS role", "message AS text")
    assert formatted(messages, links) == {}

"""Repaired conversations against a table of the best edits for every prefix."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from vitrine.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _report(turns: list[tuple]) -> tuple:
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    seen, faults = set(), []
    best = {"": (0, "", [])}

    def put(table: dict, last: str, made: tuple) -> bool:
        better = last not in table or made[:2] < table[last][:2]
        if better:
            table[last] = made
        return better

    def with_inserts(table: dict) -> dict:
        while any([put(table, due[0], (c + 5, a + "I", [*o, f"{due}:"])) for last, (c, a, o) in list(table.items()) for due in [_due(last)]]):
            pass
        return table

    best = with_inserts(best)
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "sound" if end in ".!?" else "truncated")
        seen.add((role, text))
        now = {}
        for last, (cost, audit, out) in best.items():
            put(now, last, (cost + 2, audit + "D", out))
            if faults[-1] in ("sound", "truncated"):
                more = 5 * (faults[-1] == "truncated")
                if (last, role[:1]) in AFTER:
                    put(now, AFTER[last, role[:1]], (cost + more, audit + "K", [*out, f"{role}:{text}"]))
                put(now, _due(last)[0], (cost + more + 1, audit + "R", [*out, f"{_due(last)}:{text}"]))
        best = with_inserts(now)
    cost, audit, out = min((best[k] for k in ("", "a") if k in best), key=lambda m: m[:2])
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    count = Counter(faults)
    return gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, audit, sha256("\n".join(out).encode()).hexdigest()


def _due(last: str) -> str:
    return "assistant" if last == "u" else "user"


# Chat turns made up for this test.
TEXTS = ["Yes.", "No!", "Why?", "I think that", "", " \n", "Fine.", None, "It works.\n", "Über "]


def _turns(rng: random.Random, conv: int | None, n: int, texts: int = 10**6) -> list[tuple]:
    rows = []
    for k in range(n):
        role = rng.choice(["user", "assistant"] * 3 + ["system", None, "", "tool"]) if rng.random() < 0.3 else ("user", "assistant")[k % 2]
        text = rng.choice(TEXTS) if rng.random() < 0.3 else f"Answer {rng.randrange(texts)}."
        rows.append((conv, rng.choice([k, k, k, k + 1, None]), role, text))
        if rng.random() < 0.1:
            rows.append(rows[-1])
    return rows


def _same(spark, rows: list[tuple], partitions: int = 3) -> None:
    by_conversation = defaultdict(list)
    for conv, *turn in rows:
        by_conversation[conv].append(tuple(turn))
    df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    got = {r.conv_id: tuple(r)[1:] for r in conversations.conversation_reports(df).collect()}
    assert got == {conv: _report(turns) for conv, turns in by_conversation.items()}


def test_short_conversations_get_the_cheapest_repair(spark):
    rng = random.Random(0)
    _same(spark, [row for conv in [None, *range(300)] for row in _turns(rng, conv, rng.randrange(1, 9))])


@pytest.mark.parametrize("segment", [3, conversations.SEGMENT_TURNS])
def test_long_conversations_are_repaired_in_segments(spark, monkeypatch, segment):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", segment)
    rng = random.Random(segment)
    _same(spark, _turns(rng, 7, 400) + _turns(rng, 8, 150, texts=5) + _turns(rng, 9, 3) + [(10, 1, "user", "Again.")] * 150 + [(11, 0, "system", "Be kind.")])


def test_repaired_turns_alternate(spark):
    rng = random.Random(3)
    rows = [row for conv in range(40) for row in _turns(rng, conv, 6)]
    found = defaultdict(str)
    for r in conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "part", "number", "place").collect():
        found[r.conv_id] += r.role[0]
    assert len(found) > 30 and all(roles.removeprefix("s").replace("ua", "") == "" for roles in found.values())


def test_empty_tables_and_other_columns(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hello.")]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert conversations.conversation_reports(turns.limit(0)).count() == 0
    clashing = turns.selectExpr("*", *(f"'other' as {c}" for c in ("part", "number", "copies", "first", "n", "conv", "said", "audit", "whole", "last")))
    assert [r.audit for r in conversations.conversation_reports(clashing).collect()] == ["KK"]

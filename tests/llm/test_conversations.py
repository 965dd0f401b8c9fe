"""Conversation repair against a search through all repairs, on made-up chat turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from starmart.llm import conversations
from starmart.llm.conversations import EMPTY, conversation_digests, repair_conversations

TURNS = "conv_id bigint, turn bigint, role string, text string, place int, number string"


def expected(turns: list[tuple]) -> tuple:
    """Faults, and the first repair found when trying edits by (cost, audit)."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "-")
        seen.add((role, text))
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, i, out = heapq.heappop(queue)
        initials = "".join(role[0] for role, _ in out)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            break
        if len(out) > len(turns) + 3 or not re.fullmatch("(s?(ua)*u?)?", initials):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", i, (*out, (role, ""))))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, out))
            if faults[i] not in "bd":
                more = 3 if faults[i] == "t" else 0
                heapq.heappush(queue, (cost + more, audit + "K", i + 1, (*out, (role, text))))
                for new in {"user", "assistant"} - {role}:
                    heapq.heappush(queue, (cost + 3 + more, audit + "R", i + 1, (*out, (new, text))))
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    roles = [role[0] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (gaps, *map(faults.count, "bdt"), illegal, cost, audit, digest)


def made_up(rng: random.Random, n: int) -> list[tuple]:
    return [
        (
            rng.choice([i, i, i, i + 1, None]),
            rng.choice(["user", "assistant"] * 3 + ["system", " "]),
            rng.choice(["Hello.", "What?", "Is it so", "Yes! ", " \n", "", f"No {i}.", f"More {i}."]),
        )
        for i in range(n)
    ]


# Short spans, so that conversations are put together from many of them.
@pytest.mark.parametrize(("span", "fan"), [(512, 64), (2, 2)])
def test_repairs_equal_a_search_through_all(spark, monkeypatch, span, fan):
    monkeypatch.setattr(conversations, "SPAN", span)
    monkeypatch.setattr(conversations, "FAN", fan)
    rng = random.Random(span)
    by_id = {i: made_up(rng, rng.randint(1, 6)) for i in range(60)}
    rows = [(i, *t, 1, "x") for i, turns in by_id.items() for t in turns]
    rng.shuffle(rows)
    summary, repaired = repair_conversations(spark.createDataFrame(rows, TURNS))
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    found = {r["conv_id"]: (*r[1:], digests.get(r["conv_id"], EMPTY)) for r in summary.collect()}
    for i, turns in by_id.items():
        assert found[i] == expected(turns), turns


def test_odd_tables(spark):
    summary, repaired = repair_conversations(spark.createDataFrame([], TURNS))
    assert summary.count() == 0 and repaired.count() == 0
    rows = [(None, 0, None, None, 1, "x"), (None, 1, "user", "Hello." * 10_000, 1, "x")]
    rows += [(5, i, "ua"[i % 2] + "x", f"{i}.", 1, "x") for i in range(3000)]
    summary, repaired = repair_conversations(spark.createDataFrame(rows, TURNS))
    found = {r["conv_id"]: r for r in summary.collect()}
    assert found[None]["audit"] == "DKI" and found[None]["blank"] == 1
    assert found[5]["cost"] == 0 and found[5]["audit"] == "K" * 3000
    assert repaired.where("conv_id = 5").count() == 3000

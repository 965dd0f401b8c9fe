"""Exact duplicates against a plain grouping of small made-up documents."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.llm.exact_duplicates import duplicate_groups, sha256, take_new_documents
from starmart.llm.jobs import find_exact_duplicates

DOCS = "doc_id bigint, text string, digest string, size int"


def bare(text: str | None) -> str:
    return (text or "").translate({ord(c): None for c in " \t\n\x0b\f\r"})


def expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[bare(text)].append((-len(text or ""), doc_id))
    out = []
    for doc_id, text, *_ in rows:
        members = groups[bare(text)]
        keep = min(members)[1]
        out.append((doc_id, keep, len(members), keep == doc_id))
    return sorted(out)


def write(spark, rows, folder, mode="append"):
    spark.createDataFrame(rows, DOCS).repartition(3).write.mode(mode).parquet(f"{folder}/documents.parquet")


def made_up(first: int, n: int) -> list[tuple]:
    rng = random.Random(first)
    texts = ["a b", "ab", "a\tb ", "a b", "A b", "", None, " ", "long " * 20_000, "\x00", "é"]
    return [
        (first + i, rng.choice([*texts, f"only {first + i}", "hot copy", " hot copy"]), "x", 1)
        for i in range(n)
    ]


# With the weak digest, most texts share theirs with others and must be told apart.
@pytest.mark.parametrize("digest", [sha256, lambda t: (F.crc32(t) % 3).cast("string")])
def test_groups_stay_right_as_documents_arrive(spark, scratch, digest):
    rows = []
    for first in (100, 0):  # later documents have smaller ids, so others stay
        new = made_up(first, 60)
        rows += new
        write(spark, new, scratch)
        take_new_documents(spark, scratch, "documents", f"{scratch}/out", digest)
        found = duplicate_groups(spark, scratch, "documents", f"{scratch}/out", digest)
        assert sorted(tuple(r)[:4] for r in found.collect()) == expected(rows)


def test_odd_tables(spark, scratch):
    write(spark, [], f"{scratch}/empty")
    assert find_exact_duplicates(spark, f"{scratch}/empty").count() == 0
    repeated = [(1, "same", "x", 1), (1, "same", "x", 1), (None, "same", "x", 1)]
    write(spark, repeated, f"{scratch}/repeated")
    found = find_exact_duplicates(spark, f"{scratch}/repeated").collect()
    assert [r["keep_id"] for r in found] == [1, 1, 1]
    assert sum(r["kept"] for r in found) == 1 and {r["group_size"] for r in found} == {3}
    assert {r["text_sha256"] for r in found} == {hashlib.sha256(b"same").hexdigest()}

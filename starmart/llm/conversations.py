"""Repair of damaged conversations at the least cost, by parsing their turns.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. A repair keeps, re-roles or deletes every turn and may insert empty
ones anywhere. It is found by weighted CYK parsing: the grammar is in Chomsky normal form
and each span of turns has a cell per nonterminal with its cheapest (cost, audit), the
audit being the initials of the edits. Of equal costs the smallest audit counts.

A nonterminal is a pair of states, what was read last before the span and at its end. As
the state in between is part of the binary rules, every split of a span leads to the same
cells, so one split is enough. Cells are combined bottom-up by span length: first within
spans of bounded length, in parallel also for one very long conversation, then over ever
more of these spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import map_texts
from starmart.operators.keys import with_dense_ids
from starmart.session import new_run_folder

WHITESPACE = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; CUT_OFF is added for a truncated turn that stays
SPAN = 512  # turns parsed together at first
FAN = 64  # spans combined in one step
EMPTY = hashlib.sha256(b"").hexdigest()

# Read last: nothing, system, user, assistant. A conversation may end with nothing or "a".
STATES = " sua"
RULES = [(" ", "s"), (" ", "u"), ("s", "u"), ("a", "u"), ("u", "a")]
ENDS = [" ", "a"]

Cells = dict[str, tuple[int, str]]


def _combined(left: Cells, right: Cells) -> Cells:
    """Cells of a span from those of its two parts."""
    cells: Cells = {}
    for a, (cost_a, audit_a) in left.items():
        for state in STATES:
            b = right.get(a[1] + state)
            if b is None:
                continue
            found, name = (cost_a + b[0], audit_a + b[1]), a[0] + state
            if name not in cells or found < cells[name]:
                cells[name] = found
    return cells


def _insertions() -> Cells:
    """What insertions alone reach; no longer way can be cheaper than one through all states."""
    one = {s + s: (0, "") for s in STATES} | {
        before + role: (INSERT, "I") for before, role in RULES if role != "s"
    }
    return reduce(_combined, [one] * len(STATES))


_INSERTED = _insertions()


@lru_cache(maxsize=None)
def _turn_cells(role: str, fault: str) -> Cells:
    cells = {s + s: (DELETE, "D") for s in STATES}
    if fault not in "bd":
        extra = CUT_OFF if fault == "t" else 0
        for before, after in RULES:
            if after == role:
                cells[before + after] = (extra, "K")
            elif after != "s":
                cells[before + after] = (REROLE + extra, "R")
    return _combined(_combined(_INSERTED, cells), _INSERTED)


def _span_cells(turns: str) -> Cells:
    """Cells of a span; ``turns`` has two characters a turn, its role and fault."""
    return _short_span_cells(turns) if len(turns) <= 32 else _split(turns)


@lru_cache(maxsize=1 << 15)
def _short_span_cells(turns: str) -> Cells:
    return _turn_cells(turns[0], turns[1]) if len(turns) == 2 else _split(turns)


def _split(turns: str) -> Cells:
    middle = len(turns) // 4 * 2
    return _combined(_span_cells(turns[:middle]), _span_cells(turns[middle:]))


def _illegal(roles: str) -> int:
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))


_SPANS = (
    "conv_id bigint, number bigint, first_place bigint, ends string, illegal bigint, "
    "names array<string>, costs array<bigint>, audits array<string>"
)


def _as_columns(batch: dict[str, list], ends: list, illegal: list, cells: list[Cells]) -> dict:
    return {
        "conv_id": batch["conv_id"], "number": batch["number"],
        "first_place": batch["first_place"], "ends": ends, "illegal": illegal,
        "names": [list(c) for c in cells],
        "costs": [[cost for cost, _ in c.values()] for c in cells],
        "audits": [[audit for _, audit in c.values()] for c in cells],
    }


def _parse(batch: dict[str, list]) -> dict[str, list]:
    roles = [turns[::2] for turns in batch["turns"]]
    return _as_columns(
        batch, [r[0] + r[-1] for r in roles], [_illegal(r) for r in roles],
        [_span_cells(turns) for turns in batch["turns"]],
    )


def _join_spans(batch: dict[str, list]) -> dict[str, list]:
    ends, illegal, cells = [], [], []
    for parts in batch["parts"]:
        edges = "".join(p["ends"] for p in parts)
        ends.append(edges[0] + edges[-1])
        illegal.append(sum(p["illegal"] for p in parts) + sum(
            _illegal(edges[i : i + 2]) for i in range(1, len(edges) - 1, 2)
        ))
        row = [dict(zip(p["names"], zip(p["costs"], p["audits"]))) for p in parts]
        while len(row) > 1:
            row = [
                _combined(*row[i : i + 2]) if i + 1 < len(row) else row[i]
                for i in range(0, len(row), 2)
            ]
        cells.append(row[0])
    return _as_columns(batch, ends, illegal, cells)


def _cheapest(batch: dict[str, list]) -> dict[str, list]:
    best = []
    for columns in zip(batch["names"], batch["costs"], batch["audits"]):
        cells = {name: (cost, audit) for name, cost, audit in zip(*columns)}
        best.append(min(cells[" " + end] for end in ENDS if " " + end in cells))
    kept = ("conv_id", "first_place", "illegal")
    return {c: batch[c] for c in kept} | {"cost": [b[0] for b in best], "audit": [b[1] for b in best]}


def _edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of the repaired conversations: its number, the place of the turn it
    comes from (none for inserted ones) and its role where that changes."""
    names = ["conv_id", "number", "place", "role"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=names
        )

    rows: list[tuple] = []
    for batch in batches:
        for turn in batch.to_pylist():
            audit, place, number = turn["audit"], turn["first_place"], 0
            system = (len(audit) - audit.count("D")) % 2  # pairs, and one more with a system turn
            for edit in audit:
                if edit != "D":
                    role = None if edit == "K" else ("user", "assistant")[(number - system) % 2]
                    rows.append((turn["conv_id"], number, None if edit == "I" else place, role))
                    number += 1
                place += edit != "I"
                if len(rows) >= 10_000:
                    yield batch_of(rows)
                    rows = []
    yield batch_of(rows)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and the cheapest repair of each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The turns of a conversation
    are taken by ``turn``, NULL first; those of one number by role and text. Returns

    * one row per conversation: ``gaps`` (numbers missing between its first and last turn),
      turns that are ``blank``, ``duplicate`` (role and text were seen before) or
      ``truncated`` (no full stop, exclamation or question mark at the end), each turn
      counted for its first fault only, ``illegal`` (neighbours whose roles can't follow
      each other), and the ``cost`` and ``audit`` of the repair;
    * the repaired turns: ``conv_id``, ``number`` from 0, ``role`` and ``text``.

    Blank and duplicate turns are always deleted. A NULL text is blank. A role other than
    system, user and assistant, told by its first letter, can't stay as it is. Rows without
    conv_id make up one conversation. Repeated rows are duplicates; other columns are ignored.
    """
    spark = turns.sparkSession
    folder = new_run_folder(spark, "conversations")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    rows = written(
        with_dense_ids(
            turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "role", "text"),
            ["conv_id", "turn", "role", F.left("text", F.lit(64)).asc_nulls_first(), F.sha2("text", 256).asc()],
            "place",
        ),
        "rows",
    )
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITESPACE)), F.lit(1))
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    marked = rows.select(
        "conv_id", "place", "turn", "role", F.sha2("text", 256).alias("digest"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
        F.when(end == "", "b").when(~end.isin(".", "!", "?"), "t").otherwise("-").alias("fault"),
    )
    first = marked.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"))
    marked = written(
        marked.join(first.select("place", F.lit(True).alias("is_first")), "place", "left").select(
            "conv_id", "place", "turn", "initial",
            F.when((F.col("fault") != "b") & F.col("is_first").isNull(), "d")
            .otherwise(F.col("fault")).alias("fault"),
        ),
        "marked",
    )

    faults = {"b": "blank", "d": "duplicate", "t": "truncated"}
    counts = (
        marked.groupBy("conv_id", "turn")
        .agg(*[F.count_if(F.col("fault") == f).alias(name) for f, name in faults.items()])
        .groupBy("conv_id")
        .agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0))
            .cast("bigint").alias("gaps"),
            *[F.sum(name).alias(name) for name in faults.values()],
        )
    )

    def gathered(df: DataFrame, size: int, item, name: str) -> DataFrame:
        """At most ``size`` items a row, in order."""
        return df.groupBy("conv_id", F.floor(F.col("number") / size).alias("number")).agg(
            F.min("first_place").alias("first_place"),
            F.sort_array(F.collect_list(item)).alias(name),
        )

    turn = F.struct("place", F.concat("initial", "fault").alias("turn"))
    spans = gathered(
        marked.withColumns({"number": F.col("place"), "first_place": F.col("place")}), SPAN, turn, "turns"
    ).withColumn("turns", F.array_join("turns.turn", ""))
    spans = written(map_texts(spans, spans.columns, _parse, _SPANS), "spans-0")
    start = spans.groupBy(F.col("conv_id").alias("id")).agg(F.min("number").alias("start"))
    spans = spans.join(start, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", (F.col("number") - F.col("start")).alias("number"), *spans.columns[2:]
    )
    step = 0
    while not spans.where("number > 0").isEmpty():
        step += 1
        part = F.struct("number", "ends", "illegal", "names", "costs", "audits")
        parts = gathered(spans, FAN, part, "parts")
        spans = written(map_texts(parts, parts.columns, _join_spans, _SPANS), f"spans-{step}")

    repairs = written(
        map_texts(
            spans, ["conv_id", "first_place", "illegal", "names", "costs", "audits"], _cheapest,
            "conv_id bigint, first_place bigint, illegal bigint, cost bigint, audit string",
        ),
        "repairs",
    )
    summary = counts.join(
        repairs.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))
    ).select("conv_id", "gaps", *faults.values(), "illegal", "cost", "audit")
    edited = written(
        repairs.select("conv_id", "first_place", "audit").mapInArrow(
            _edited_turns, "conv_id bigint, number bigint, place bigint, role string"
        ),
        "edited",
    )
    sources = rows.select("place", F.col("role").alias("old_role"), "text")
    repaired = (
        edited.where("place is not null").join(sources, "place")
        .select("conv_id", "number", F.coalesce("role", "old_role").alias("role"), "text")
        .union(edited.where("place is null").select("conv_id", "number", "role", F.lit("")))
    )
    return summary, repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256``, the digest of its ``role:text`` lines by ``number``.

    A digest needs its turns one after the other, so each conversation is read by one task,
    as a sorted stream of which only one batch is in memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"conv_id": pa.array([current], pa.int64()), "sha256": [state.hexdigest()]}
            )

        current, state = None, None
        for batch in batches:
            for turn in batch.to_pylist():
                if state is None or turn["conv_id"] != current:
                    if state is not None:
                        yield row()
                    current, state = turn["conv_id"], hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{turn['role']}:{turn['text']}".encode())
        if state is not None:
            yield row()

    return (
        turns.select("conv_id", "number", "role", "text").repartition("conv_id")
        .sortWithinPartitions("conv_id", "number")
        .mapInArrow(digest, "conv_id bigint, sha256 string")
    )

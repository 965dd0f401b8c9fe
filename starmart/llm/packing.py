"""Packing tokenised documents into training sequences of a fixed capacity.

Documents are tokenised and packed in the task that reads them, so no text or
token moves over the network. Stretches of a full window are cut off long
documents at once. What is left of each document (less than one window) is
dealt to a set of windows with multiway differencing (Karmarkar-Karp): the two
partial partitions with the largest imbalance are merged with opposing order,
largest load onto smallest, until one partition with near-equal windows is left.

A set is balanced as soon as its pieces slightly overfill its windows. What
hangs over the edge of a window is cut off and goes to the windows of the next
set, so full sets need no padding and a window costs one cut at most. The last
set of a task is packed without cuts: whenever a window exceeds its capacity,
the number of windows rises by one and the pieces are dealt again.
"""

from __future__ import annotations

import heapq
import os
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

WINDOWS_PER_SET = 32
OVERFILL = 0.05  # pieces beyond the capacity before a set is balanced
MAX_KEPT_WORDS = 1_000_000
# How the tokenizer splits a lower-case text before it merges the letters of a part.
PARTS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
)

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal the positions of ``sizes`` to ``windows`` groups with near-equal sums."""
    if not sizes:
        return [[] for _ in range(windows)]
    heap = [
        (-size, i, [size] + [0] * (windows - 1), [[i]] + [[] for _ in range(windows - 1)])
        for i, size in enumerate(sizes)
    ]
    heapq.heapify(heap)
    tie = len(sizes)
    while len(heap) > 1:
        _, _, loads, groups = heapq.heappop(heap)
        _, _, other_loads, other_groups = heapq.heappop(heap)
        merged = [
            (a + b, g + h)
            for a, b, g, h in zip(loads, reversed(other_loads), groups, reversed(other_groups))
        ]
        merged.sort(key=lambda x: -x[0])
        least = merged[-1][0]
        tie += 1
        heapq.heappush(
            heap,
            (least - merged[0][0], tie, [x[0] - least for x in merged], [x[1] for x in merged]),
        )
    return heap[0][3]


def balance_within(sizes: list[int], capacity: int) -> list[list[int]]:
    """As :func:`balance`, with as many windows as it takes to keep to ``capacity``.

    No size may exceed the capacity.
    """
    windows = -(-sum(sizes) // capacity)
    while True:
        groups = balance(sizes, windows)
        if all(sum(sizes[i] for i in g) <= capacity for g in groups):
            return groups
        windows += 1


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 bytes stand for themselves, the others for letters from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    It serves tokenizers that lower-case the text, drop white space, split letters
    from other characters and then apply byte-level merges within each word. The
    ids of a text are then those of its words in turn, so the ids of a word are
    worked out once and kept, up to a bounded number of words. The names of special
    tokens get their own ids, as in a plain call of the tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        names = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = regex.compile("|".join(map(regex.escape, names)) or "(?!)")
        self._merges = self._tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._ids: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if (
            "\u03a3" in text or not unicodedata.is_normalized("NFC", text)
            or "<" in text and self._special.search(text)
        ):
            return self._whole(text)  # forms that depend on their neighbours, special tokens
        words = text.lower().replace("\n", " ").split(" ")
        known = self._ids
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            return b"".join([known[w] if w in known else self._new(w) for w in words])

    def _whole(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _new(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = _packed([t.id for t in self._merges(word)])
        elif not word.isascii() and any(unicodedata.category(c) == "Cn" for c in word):
            ids = self._whole(word)  # characters that libraries of other ages class differently
        elif (parts := PARTS.findall(word)) == [word]:
            letters = "".join([self._letters[b] for b in word.encode()])
            ids = _packed([t.id for t in self._merges(letters)])
        else:
            ids = b"".join([self._ids.get(p) or self._new(p) for p in parts])
        if len(self._ids) < MAX_KEPT_WORDS and len(word) < 100:
            self._ids[word] = ids
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Packer:
    """Collects pieces (doc, start, ids, doc_tokens) and turns them into rows."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pieces: list[tuple] = []
        self.waiting = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        tokens, start = len(ids) // 4, 0
        while tokens - start >= self.capacity:
            self._emit([(doc_id, start, ids[4 * start : 4 * (start + self.capacity)], tokens)])
            start += self.capacity
        if start < tokens:
            self.pieces.append((doc_id, start, ids[4 * start :], tokens))
            self.waiting += tokens - start
        if self.waiting >= WINDOWS_PER_SET * self.capacity * (1 + OVERFILL):
            self._full_set()

    def _full_set(self) -> None:
        pieces, self.pieces, self.waiting = self.pieces, [], 0
        for group in balance([len(p[2]) // 4 for p in pieces], WINDOWS_PER_SET):
            window, room = [], self.capacity
            for doc_id, start, ids, tokens in (pieces[i] for i in group):
                if room:
                    window.append((doc_id, start, ids[: 4 * room], tokens))
                if (rest := ids[4 * room :]):
                    self.pieces.append((doc_id, start + room, rest, tokens))
                    self.waiting += len(rest) // 4
                room = max(0, room - len(ids) // 4)
            self._emit(window)

    def finish(self) -> None:
        for group in balance_within([len(p[2]) // 4 for p in self.pieces], self.capacity):
            self._emit([self.pieces[i] for i in group])
        self.pieces, self.waiting = [], 0

    def _emit(self, window: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in window:
            length = len(ids) // 4
            self.rows.append(
                (doc_id, start, length, zlib.crc32(ids), tokens, self.sequence, offset, ids)
            )
            offset += length
        self.sequence += 1

    def take(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
    with_ids: bool = False,
) -> DataFrame:
    """Pack the whole texts of ``docs`` (doc_id, text) into sequences.

    A document is the ids of its text followed by ``end_id``. Returns one row per
    piece of a document: where it starts in the document, its length, the CRC-32
    of its ids, the document's length, and its sequence and offset there. Every
    id is in exactly one piece, and offsets in a sequence have no gaps. ``with_ids`` adds
    the ids themselves as a column ``ids``, ready for training.

    A NULL or empty text is the end id alone. NULL and repeated doc_ids are packed
    like others; an empty table gives no rows; other columns are ignored.
    """
    schema = StructType.fromDDL(PIECES + (", ids array<int>" if with_ids else ""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        tokenizer = WordTokenizer(tokenizer_path)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        end = end_id.to_bytes(4, "little")

        def rows() -> pa.RecordBatch:
            *columns, ids = zip(*packer.take())
            arrays = [pa.array(c, type=f.type) for c, f in zip(columns, arrow)]
            if with_ids:
                ends = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                arrays.append(
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, arrow.field("ids").type)
                )
            return pa.RecordBatch.from_arrays(arrays, schema=arrow)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                packer.add(doc_id.as_py(), tokenizer.encode(text.as_py() or "") + end)
            if packer.rows:
                yield rows()
        packer.finish()
        if packer.rows:
            yield rows()

    return docs.select("doc_id", "text").mapInArrow(run, schema)

"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

1. Each document becomes the set of its word shingles and a signature: for each
   coordinate, the least value of a hash over the set. Two sets agree in a
   coordinate with a chance equal to their similarity.
2. Documents with the same set are folded into one.
3. Every document is posted under each of its first coordinates and the value
   there. Pairs that agree in enough of all coordinates must meet in one of
   these lists, so the rest of the signature is never posted (prefix); it is
   only compared when two documents meet. A list is sorted by the coordinates
   that follow, which puts the most similar documents side by side, and only
   neighbours are compared, never all pairs of a list.
4. Neighbours that agree in at least :data:`MATCHES` coordinates form loose
   groups. Full shingle sets are built for their members only, and links are
   confirmed on these sets. Members are dealt to blocks of bounded size; a group
   over several blocks shares leaders that are in all of them, which links real
   copies across blocks.
5. What the leaders could not link to a group's main part, such as pages that
   only share a template, visits other blocks. Shingles are ordered from rare to
   common; two sets alike enough must share one of their rarest, so a document
   visits only blocks where one of its rarest shingles is among the rarest too.
6. Links between loose groups, which no list put side by side, are found without chance.
   Every set is cut into more segments than two sets alike enough can differ in shingles,
   so these have a whole segment in common (PartEnum's first level). Unlike documents
   hardly ever do, however many there are. Those that do are compared by their rarest
   shingles, and pairs that share enough of these are confirmed on full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.texts import map_texts, split_by_ids
from starmart.session import written

COORDINATES = 32
MATCHES = 17  # at a similarity of 0.8, fewer agree in one pair of 6000
POSTED = COORDINATES - MATCHES + 1
BLOCK = 1024  # members compared in one task
LEADERS = 32
ORDERING_DOCS = 20_000  # about so many documents tell which shingles are common
COMMON = 100_000  # shingles known to be common, at most
SEGMENT_BYTES = 6  # of a segment's key; segments that share one by chance cost time only

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = np.ones(1, np.uint64)
_back = np.ones(1, np.uint64)
_SEEDS = np.array(
    [pow(0xD1342543DE82EF95, i + 1, 1 << 64) | 1 for i in range(COORDINATES)], np.uint64
)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers_to(n: int) -> None:
    global _powers, _back
    if len(_powers) < n:
        n = max(n, 1 << 16)
        with np.errstate(over="ignore"):
            _powers = np.cumprod(np.r_[np.uint64(1), np.full(n, _MULTIPLIER, np.uint64)])
            _back = np.cumprod(np.r_[np.uint64(1), np.full(n, _INVERSE, np.uint64)])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words.

    Letters A-Z count as lower case; words are parted by ASCII white space. A
    shorter text is one shingle, a text without words none.
    """
    if not text:
        return np.empty(0, np.uint64)
    raw = _LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    inside = np.r_[False, ~_SPACE[raw], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.empty(0, np.uint64)
    _powers_to(len(raw) + 1)
    # A word's hash is the polynomial of its bytes, cut out of a running sum.
    running = np.r_[np.uint64(0), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers[: len(raw)])]
    hashes = _mixed((running[end] - running[start]) * _back[start])
    n = min(words, len(hashes))
    total = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        total = _mixed(total * np.uint64(_MULTIPLIER) + hashes[i : i + len(total)])
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash of a set under each of :data:`COORDINATES` hash functions."""
    least = np.empty(COORDINATES, np.uint64)
    for i, seed in enumerate(_SEEDS):
        h = shingles * seed
        least[i] = (h ^ (h >> np.uint64(29))).min() if i % 2 else h.min()
    return (_mixed(least) >> np.uint64(32)).astype(np.uint32)


def common_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that come up often in a part of the documents, sorted, and how often.

    They only say in which order shingles are compared. Links don't depend on the order,
    so a part of bounded size is enough.
    """
    share = min(1.0, ORDERING_DOCS / max(1, docs.count()))
    some = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def build(batch: dict[str, list]) -> dict[str, list]:
        return {"shingles": [shingle_set(t, words).view(np.int64) for t in batch["text"]]}

    found = (
        map_texts(some.select("text").distinct(), ["text"], build, "shingles array<bigint>")
        .select(F.explode("shingles").alias("shingle"))
        .groupBy("shingle").count().where("count > 2")
        .orderBy(F.desc("count"), "shingle").limit(COMMON)
        .toPandas()
    )
    shingles = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found["count"].to_numpy(np.int64)[order]


def _signatures(words: int, percent: int, common: np.ndarray, counts: np.ndarray):
    def process(batch: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"n_shingles": [], "set_key": [], "signature": [], "segments": []}
        for text in batch["text"]:
            s = shingle_set(text, words)
            out["n_shingles"].append(len(s))
            key = None
            if len(s):
                at = np.arange(1, len(s) + 1, dtype=np.uint64)
                key = b"".join(
                    int(v).to_bytes(8, "little") for v in (_mixed(s).sum(), _mixed(s ^ _mixed(at)).sum())
                )
            out["set_key"].append(key)
            out["signature"].append(signature(s).tobytes() if len(s) else None)
            keys = segment_keys(s, common, counts, percent) if len(s) else s
            out["segments"].append(keys.view(np.uint8).reshape(-1, 8)[:, :SEGMENT_BYTES].tobytes())
        return out | {"doc_id": batch["doc_id"]}

    return process


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per posted coordinate: list, signature turned to begin after it, document."""
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            sig = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint32)
            sig = sig.reshape(-1, COORDINATES)
            docs = part.column("doc_id").to_numpy()
            short = (sig & np.uint32(0xFFFF)).astype(">u2")
            for c in range(POSTED):
                turned = np.roll(short, -c - 1, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((sig[:, c].astype(np.int64) << 5) | c),
                        pa.FixedSizeBinaryArray.from_buffers(
                            pa.binary(2 * COORDINATES), len(docs),
                            [None, pa.py_buffer(np.ascontiguousarray(turned).tobytes())],
                        ).cast(pa.binary()),
                        pa.array(docs),
                    ],
                    names=["list", "turned", "doc_id"],
                )


class Groups:
    """Nodes merged into groups; a group's root is its smallest node."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, node: int) -> int:
        parent = self.parent
        top = node
        while (up := parent.get(top, top)) != top:
            top = up
        while (up := parent.get(node, node)) != top:
            parent[node], node = top, up
        return top

    def merge(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)
            self.parent.setdefault(min(a, b), min(a, b))

    def links(self) -> tuple[list[int], list[int]]:
        nodes = list(self.parent)
        return nodes, [self.root(n) for n in nodes]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between neighbours in sorted lists that agree in enough coordinates."""
    groups = Groups()
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        lists, docs = batch.column("list").to_numpy(), batch.column("doc_id").to_numpy()
        turned = np.frombuffer(b"".join(batch.column("turned").to_pylist()), ">u2")
        turned = turned.reshape(-1, COORDINATES)
        if last:
            lists, docs = np.r_[last[0], lists], np.r_[last[1], docs]
            turned = np.concatenate([last[2], turned])
        for step in (1, 2):
            same = np.flatnonzero(lists[step:] == lists[:-step])
            agree = (turned[same] == turned[same + step]).sum(1)
            for i in same[agree >= MATCHES]:
                groups.merge(int(docs[i]), int(docs[i + step]))
        last = lists[-2:], docs[-2:], turned[-2:]
    a, b = groups.links()
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def linked_sets(
    docs: np.ndarray, sets: list[np.ndarray], percent: int, first: np.ndarray | None = None
) -> Groups:
    """Merge documents whose sets share ``percent`` of their union.

    Shared shingles are counted through an inverted index of the block. With
    ``first``, only pairs of a marked and an unmarked document are compared.
    """
    groups = Groups()
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    order = np.argsort(flat, kind="stable")
    owner_by_shingle = owner[order]
    begins = np.r_[True, flat[order][1:] != flat[order][:-1]] if len(flat) else np.empty(0, bool)
    starts = np.flatnonzero(begins)
    ends = np.r_[starts[1:], len(flat)].astype(np.int64)
    number = np.empty(len(flat), np.int64)
    number[order] = np.cumsum(begins) - 1
    at = np.r_[0, np.cumsum(sizes)]
    for i in range(len(sets)):
        if first is not None and not first[i]:
            continue
        mine = number[at[i] : at[i + 1]]
        lo, n = starts[mine], ends[mine] - starts[mine]
        if n.sum() == len(mine):
            continue
        shared_with = owner_by_shingle[
            np.repeat(lo - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        ]
        shared = np.bincount(shared_with, minlength=len(sets))
        near = 100 * shared >= percent * (sizes + sizes[i] - shared)
        if first is None:
            near[: i + 1] = False
        else:
            near &= ~first
        for j in np.flatnonzero(near):
            groups.merge(int(docs[i]), int(docs[j]))
    return groups


def _confirm(percent: int):
    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        first = rows["outside"].to_numpy(bool)
        groups = linked_sets(rows["doc_id"].to_numpy(), sets, percent, first if first.any() else None)
        a, b = groups.links()
        return pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})

    return confirm


def rarest_shingles(
    shingles: np.ndarray, common: np.ndarray, counts: np.ndarray, percent: int
) -> tuple[np.ndarray, int]:
    """The shingles of a set that any set alike enough must meet, rarest first.

    ``common`` are sorted shingles with ``counts``; all others are rarer. Sets that share
    ``percent`` of their union have a shingle in common that is among the ones returned
    for both, and for the smaller set even among the first ``n``, returned as well.
    """
    size = len(shingles)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        often = np.where(common[at] == shingles, counts[at], 0)
        shingles = shingles[np.lexsort((shingles, often))]
    least = -(-percent * size // 100)
    least_of_smaller = -(-2 * percent * size // (100 + percent))
    return shingles[: size - least + 1], size - least_of_smaller + 1


def segment_keys(
    shingles: np.ndarray, common: np.ndarray, counts: np.ndarray, percent: int
) -> np.ndarray:
    """Keys of segments of a sorted set; any set alike enough has one of them, too.

    Hashes are cut into ranges, and a segment is what a set has in one of these. Sets that
    share ``percent`` of their union differ in at most ``spare`` shingles, each in one
    range, so all other segments are the same. With more ranges than that, it is enough to
    take ``spare + 1`` segments of each set, rarest first. The number of ranges follows the
    size: it is one for all sizes from a power of two to the next, and sets near enough to
    the next one are cut in its way as well.
    """
    size = len(shingles)
    spare = 100 * size // percent - size
    rarity = np.full(size, 16)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        often = common[at] == shingles
        rarity[often] = np.maximum(0, 16 - np.frexp(counts[at[often]])[1])
    hashes = _mixed(shingles)
    found = []
    level = size.bit_length() - 1
    while 100 * size >= percent << level:
        largest = 2 << level
        ranges = (100 * largest // percent - largest) * 23 // 20 + 2
        number = ((shingles >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, number[1:] != number[:-1]])
        keys = _mixed(np.add.reduceat(hashes, starts) + np.uint64(level))
        keys = keys[np.lexsort((keys, -np.add.reduceat(rarity, starts)))][: spare + 1]
        if len(keys) <= spare:  # empty segments come last
            empty = np.setdiff1d(np.arange(ranges, dtype=np.uint64), number)
            empty = _mixed((empty << np.uint64(6)) + np.uint64(level + 1))
            keys = np.r_[keys, np.sort(empty)[: spare + 1 - len(keys)]]
        found.append(keys)
        level += 1
    return np.concatenate(found)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per segment of a document: its key, the document and the group of that."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            segments = part.column("segments").to_pylist()
            n = [len(s) // SEGMENT_BYTES for s in segments]
            keys = np.zeros((sum(n), 8), np.uint8)
            keys[:, :SEGMENT_BYTES] = np.frombuffer(b"".join(segments), np.uint8).reshape(-1, SEGMENT_BYTES)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys.view(np.int64).ravel()),
                    *[pa.array(np.repeat(part.column(c).to_numpy(), n)) for c in ("doc_id", "part")],
                ],
                names=["segment", "doc_id", "part"],
            )


def _rarest(percent: int):
    """Rare shingles of the members at home in a block, in an order set by the leaders."""

    def post(rows: pd.DataFrame) -> pd.DataFrame:
        leaders = [np.frombuffer(s, np.uint64) for s in rows["shingles"][rows["leads"]]]
        common, counts = np.unique(
            np.concatenate(leaders) if leaders else np.empty(0, np.uint64), return_counts=True
        )
        home = rows[rows["n"] == rows["home"]]
        found = [
            rarest_shingles(np.frombuffer(s, np.uint64), common, counts, percent)
            for s in home["shingles"]
        ]
        posted = home[["doc_id", "group", "home", "part", "outside"]]
        posted = posted.loc[posted.index.repeat([len(rare) for rare, _ in found])]
        return posted.assign(
            shingle=np.concatenate([rare for rare, _ in found]).view(np.int64) if found else [],
            first=np.concatenate([np.arange(len(rare)) < n for rare, n in found]) if found else [],
        )

    return post


def near_duplicates(
    docs: DataFrame, work_folder: str, words: int = 4, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union.

    Takes ``docs`` (doc_id, text) and returns doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (true for that document), a row
    per input row. Intermediate tables go to ``work_folder``.

    A document without text or words has no shingles and is linked with nothing.
    Repeated doc_ids keep their rows. A NULL doc_id can't name a group: such a row
    belongs to the group of its exact copies and is kept only without any. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    common, counts = common_shingles(docs, words)
    map_texts(
        docs, ["doc_id", "text"], _signatures(words, percent, common, counts),
        "doc_id bigint, n_shingles bigint, set_key binary, signature binary, segments binary",
    ).write.parquet(f"{work_folder}/signatures")
    signed = spark.read.parquet(f"{work_folder}/signatures")
    folded = signed.where("doc_id is not null and set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"),
        *[F.first(c).alias(c) for c in ("signature", "segments")],
    )
    folded.write.parquet(f"{work_folder}/folded")
    folded = spark.read.parquet(f"{work_folder}/folded")

    postings = folded.select("signature", "doc_id").mapInArrow(
        _postings, "list bigint, turned binary, doc_id bigint"
    )
    loose = connected_components(
        postings.repartitionByRange("list", "turned")
        .sortWithinPartitions("list", "turned")
        .mapInArrow(_neighbours, "a bigint, b bigint"),
        f"{work_folder}/loose",
    )
    links = _confirmed_links(docs, loose, work_folder, words, percent)
    found = connected_components(links, f"{work_folder}/found")
    near = _near_other_groups(folded, loose, work_folder)
    more = _links_between(docs, near, work_folder, words, percent, common, counts)
    if not more.isEmpty():
        joined = more.union(found.select("node", "component"))
        found = connected_components(joined, f"{work_folder}/joined")
    names = (
        folded.select("set_key", F.col("doc_id").alias("node"))
        .join(found, "node", "left")
        .select("set_key", F.coalesce("component", "node").alias("group"))
    )
    return signed.join(names, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.coalesce("group", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("group", "doc_id"), F.col("group").isNull())
        .alias("kept"),
    )


def _near_other_groups(folded: DataFrame, loose: DataFrame, work_folder: str) -> DataFrame:
    """``doc_id`` and ``part`` (its loose group) of documents with a segment of another group.

    All others have no link to another group.
    """
    spark = folded.sparkSession
    segments = (
        folded.join(loose.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", F.coalesce("component", "doc_id").alias("part"), "segments")
        .mapInArrow(_segments, "segment bigint, doc_id bigint, part bigint")
    )
    (
        segments.groupBy("segment").agg(F.min("part").alias("low"), F.max("part").alias("high"))
        .where("low != high").select("segment")
        .write.parquet(f"{work_folder}/segments")
    )
    shared = spark.read.parquet(f"{work_folder}/segments")
    segments.join(shared, "segment").select("doc_id", "part").distinct().write.parquet(
        f"{work_folder}/near"
    )
    return spark.read.parquet(f"{work_folder}/near")


def _links_between(
    docs: DataFrame, near: DataFrame, work_folder: str, words: int, percent: int,
    common: np.ndarray, counts: np.ndarray,
) -> DataFrame:
    """Links between documents of different groups, confirmed on full shingle sets.

    ``near`` has the documents to compare (``doc_id``) and their groups (``part``). Two sets
    alike enough share one of their rarest shingles. Past the last of these that either
    could share, at most ``rest`` shingles follow, so a pair with too few in common until
    then can't be alike and its sets are never put side by side.
    """
    spark = docs.sparkSession

    def build(batch: dict[str, list]) -> dict[str, list]:
        sets = [shingle_set(t, words) for t in batch["text"]]
        return {
            "doc_id": batch["doc_id"], "part": batch["part"], "n": [len(s) for s in sets],
            "rarest": [rarest_shingles(s, common, counts, percent)[0].view(np.int64) for s in sets],
            "shingles": [s.tobytes() for s in sets],
        }

    texts = split_by_ids(docs.select("doc_id", "text"), near)[1].join(near, "doc_id").distinct()
    map_texts(
        texts, ["doc_id", "part", "text"], build,
        "doc_id bigint, part bigint, n bigint, rarest array<bigint>, shingles binary",
    ).where("n > 0").write.parquet(f"{work_folder}/near-sets")
    sets = spark.read.parquet(f"{work_folder}/near-sets")
    postings = sets.select(
        "doc_id", "part", "n", (F.col("n") - F.size("rarest")).alias("rest"),
        F.explode("rarest").alias("shingle"),
    )
    shared = (
        postings.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high"))
        .where("low != high").select("shingle")
    )
    postings.join(shared, "shingle").write.parquet(f"{work_folder}/shared")
    postings = spark.read.parquet(f"{work_folder}/shared")
    # Members of a list's largest group meet the others in it, not each other.
    main = (
        postings.groupBy("shingle", "part").count()
        .groupBy("shingle").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    )
    one = postings.join(main, "shingle").where("part != main").select(
        "shingle", "main", *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "part", "n", "rest")]
    )
    other = postings.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "part", "n", "rest")])
    (
        one.join(other, "shingle")
        .where("part_a != part_b and (part_b = main or part_a < part_b)")
        .where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        .groupBy(
            F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b"),
            (F.col("n_a") + F.col("n_b")).alias("n"), F.greatest("rest_a", "rest_b").alias("rest"),
        )
        .count()
        .where(f"(count + rest) * {100 + percent} >= {percent} * n")
        .select("a", "b").distinct()
        .write.parquet(f"{work_folder}/pairs")
    )
    pairs = spark.read.parquet(f"{work_folder}/pairs")

    def alike(batch: dict[str, list]) -> dict[str, list]:
        links: dict[str, list] = {"a": [], "b": []}
        for a, b, *sets in zip(batch["a"], batch["b"], batch["set_a"], batch["set_b"]):
            x, y = (np.frombuffer(s, np.uint64) for s in sets)
            both = len(np.intersect1d(x, y, assume_unique=True))
            if 100 * both >= percent * (len(x) + len(y) - both) > 0:
                links["a"].append(a)
                links["b"].append(b)
        return links

    sets = sets.select("doc_id", "shingles")
    compared = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    map_texts(compared, ["a", "b", "set_a", "set_b"], alike, "a bigint, b bigint").write.parquet(
        f"{work_folder}/links-between"
    )
    return spark.read.parquet(f"{work_folder}/links-between")


def without_copies(docs: DataFrame, work_folder: str, words: int = 4, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, that of smallest doc_id.

    Rows repeated with
    their doc_id stay together; rows without doc_id stay.
    """
    groups = near_duplicates(docs, work_folder, words, percent)
    left_out = groups.where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    left_out = written(left_out, "left-out")
    others, some = split_by_ids(docs, left_out)
    return others.union(some.join(left_out, some["doc_id"] == left_out["doc_id"], "left_anti"))


def _confirmed_links(
    docs: DataFrame, loose: DataFrame, work_folder: str, words: int, percent: int
) -> DataFrame:
    """Links between members of loose groups, confirmed on full shingle sets."""
    spark = docs.sparkSession
    sizes = loose.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    members = loose.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("group"), "members"
    )
    texts = split_by_ids(docs.select("doc_id", "text"), members)[1].join(members, "doc_id")

    def build(batch: dict[str, list]) -> dict[str, list]:
        return {
            "doc_id": batch["doc_id"], "group": batch["group"], "members": batch["members"],
            "shingles": [shingle_set(t, words).tobytes() for t in batch["text"]],
        }

    map_texts(
        texts, ["doc_id", "group", "members", "text"], build,
        "doc_id bigint, group bigint, members bigint, shingles binary",
    ).write.parquet(f"{work_folder}/sets")
    sets = spark.read.parquet(f"{work_folder}/sets").withColumn("outside", F.lit(False))
    total = sets.count()
    bins = max(1, math.ceil(total / BLOCK))
    schema = "a bigint, b bigint"

    # Small groups share blocks; large ones are dealt to blocks of their own.
    small = sets.where(F.col("members") <= BLOCK).withColumn(
        "block", F.struct(F.lit(-1).cast("bigint").alias("g"), F.pmod(F.xxhash64("group"), F.lit(bins)).alias("n"))
    )
    blocks = F.ceil(F.col("members") / BLOCK)
    every = F.sequence(F.lit(0).cast("bigint"), blocks - 1)
    large = sets.where(F.col("members") > BLOCK).withColumns({
        "home": F.pmod(F.xxhash64("doc_id"), blocks),
        "leads": F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("members")) < LEADERS,
    })
    dealt = large.withColumn("n", F.explode(F.when(F.col("leads"), every).otherwise(F.array("home"))))
    block = F.struct(F.col("group").alias("g"), "n").alias("block")
    (
        small.select("doc_id", "shingles", "outside", "block")
        .union(dealt.select("doc_id", "shingles", "outside", block))
        .groupBy("block").applyInPandas(_confirm(percent), schema)
        .write.parquet(f"{work_folder}/links")
    )
    links = spark.read.parquet(f"{work_folder}/links")
    if large.isEmpty():
        return links

    # Members outside the main part of a large group visit blocks with a link to offer.
    parts = large.select("doc_id", "group").join(
        connected_components(links, f"{work_folder}/parts").withColumnRenamed("node", "doc_id"),
        "doc_id", "left",
    ).withColumn("part", F.coalesce("component", "doc_id"))
    main = (
        parts.groupBy("group", "part").count()
        .groupBy("group").agg(
            F.max_by("part", F.struct("count", "part")).alias("main"), F.count(F.lit(1)).alias("parts")
        )
        .where("parts > 1")
    )
    parts = parts.join(main, "group").select("doc_id", "part", (F.col("part") != F.col("main")).alias("outside"))
    (
        dealt.drop("outside").join(parts, "doc_id")
        .groupBy("group", "n").applyInPandas(
            _rarest(percent),
            "doc_id bigint, group bigint, home bigint, part bigint, outside boolean, "
            "shingle bigint, first boolean",
        )
        .write.parquet(f"{work_folder}/rarest")
    )
    rarest = spark.read.parquet(f"{work_folder}/rarest")
    hosts = rarest.groupBy("group", "shingle", F.col("home").alias("n")).agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.max("first").alias("any_first")
    )
    (
        rarest.where("outside").join(hosts, ["group", "shingle"])
        .where("n != home and (first or any_first) and (low != part or high != part)")
        .select("doc_id", "group", "n").distinct()
        .write.parquet(f"{work_folder}/visits")
    )
    visits = spark.read.parquet(f"{work_folder}/visits")
    rooms = visits.groupBy("group", "n").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("rooms"))
    block = F.struct(F.col("group").alias("g"), "n", "room").alias("block")
    guests = (
        visits.join(rooms, ["group", "n"])
        .withColumn("room", F.pmod(F.xxhash64("doc_id", F.lit(2)), "rooms"))
        .select("doc_id", block)
        .join(large.select("doc_id", "shingles"), "doc_id")
        .select("doc_id", "shingles", F.lit(True).alias("outside"), "block")
    )
    at_home = (
        large.withColumn("n", F.col("home")).join(rooms, ["group", "n"])
        .withColumn("room", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("rooms") - 1)))
        .select("doc_id", "shingles", "outside", block)
    )
    again = guests.union(at_home).groupBy("block").applyInPandas(_confirm(percent), schema)
    return links.union(again)

"""Finding credentials in texts: known forms, and strings too random for text.

Three forms are matched by pattern: assignments of a value to a name such as
``password``, access keys, and long hexadecimal strings. Other long strings go
through a battery of randomness tests for the alphabet they seem to be written
in (hexadecimal, base 32, letters and digits, base 64):

* chi-squared uniformity: are the characters spread more evenly over the alphabet
  than those of ordinary text, where a few letters make up most of it?
* runs: do letter case and digits change more often than in words and names?
* serial correlation: a sequence such as ``abcdef`` or ``012345`` is even but not
  random, so a strong correlation of neighbours rules a string out.

A string's p-value is the larger of the first two. Longer strings are told from
text more surely, so the false-discovery control (Benjamini-Hochberg) works
within bands of length. It takes the p-values of all documents: a first pass
counts them in narrow bins, which gives one threshold per band, and a second pass
reports the strings below it.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import map_texts

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_NAMES = ("passw", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "random")

BANDS = (20, 28, 40, 64)  # lower edges of the length bands
BINS_PER_DECADE, MAX_BIN = 4, 80
# Chance that two letters of ordinary text are equal (digits, for hexadecimal),
# and that neighbours differ in kind (lower case, upper case, digit, other).
TEXT_REPEAT, DIGIT_REPEAT, TEXT_CHANGE = 0.065, 0.1, 0.12


def _normal_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def alphabet_size(string: str) -> int:
    """Size of the smallest encoding alphabet that holds all characters."""
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", string):
        return 16
    if re.fullmatch(r"[A-Z2-7]+=*", string):
        return 32
    return 62 if string.isalnum() else 64


def text_p_value(string: str) -> float:
    """How likely ordinary text is to look as random as ``string`` (1: not random)."""
    string = string.rstrip("=")
    n, size = len(string), alphabet_size(string)
    if n < 2:
        return 1.0
    counts: dict[str, int] = defaultdict(int)
    for c in string:
        counts[c] += 1
    repeat = DIGIT_REPEAT if size == 16 else TEXT_REPEAT
    chi2 = size / n * sum(c * c for c in counts.values()) - n
    mean = size * (repeat * (n - 1) + 1) - n
    spread = math.sqrt(2 * (size - 1) + 4 * max(0.0, n * (size * repeat - 1)))
    uniform = _normal_tail((mean - chi2) / spread)

    kinds = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c
             for c in string]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    expected = (n - 1) * TEXT_CHANGE
    runs = _normal_tail((changes - 0.5 - expected) / math.sqrt(expected * (1 - TEXT_CHANGE)))

    codes = [ord(c) for c in string]
    average = sum(codes) / n
    total = sum((c - average) ** 2 for c in codes)
    serial = sum((a - average) * (b - average) for a, b in zip(codes, codes[1:]))
    if not total or abs(serial / total) > 3 / math.sqrt(n):
        return 1.0
    return max(uniform, runs)


def _band(length: int) -> int:
    return max(b for b in BANDS if b <= length)


def _bin(p: float) -> int:
    return MAX_BIN if p <= 0 else min(MAX_BIN, int(-math.log10(p) * BINS_PER_DECADE))


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, kind number, end) of the known forms, in order of start."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [
            (m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6
        ]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    if max(map(len, text.split()), default=0) >= 24:
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def long_strings(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, float]]:
    """Long strings outside the known spans: start, end, p-value."""
    if max(map(len, text.split()), default=0) < BANDS[0]:
        return []
    taken: list[list[int]] = []  # the known spans, joined where they overlap
    for start, _, end in known:
        if taken and start < taken[-1][1]:
            taken[-1][1] = max(taken[-1][1], end)
        else:
            taken.append([start, end])
    found, at = [], 0
    for m in LONG_STRING.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at < len(taken) and taken[at][0] < m.end():
            continue
        found.append((m.start(), m.end(), text_p_value(m[0])))
    return found


def random_string_thresholds(docs: DataFrame, false_share: float = 0.01) -> dict[int, int]:
    """The least bin of -log10(p) to report, by length band, from all texts.

    At most ``false_share`` of the strings reported in a band are expected to be
    ordinary text. What comes to the driver is one count per band and bin.
    """

    def count(batch: dict[str, list]) -> dict[str, list]:
        counts: dict[tuple[int, int], int] = defaultdict(int)
        for text in batch["text"]:
            if text:
                for start, end, p in long_strings(text, known_spans(text)):
                    counts[_band(end - start), _bin(p)] += 1
        return {
            "band": [b for b, _ in counts],
            "bin": [b for _, b in counts],
            "n": list(counts.values()),
        }

    rows = (
        map_texts(docs, ["text"], count, "band int, bin int, n bigint")
        .groupBy("band", "bin")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    thresholds = {}
    for band in BANDS:
        bins = sorted(((r["bin"], r["n"]) for r in rows if r["band"] == band), reverse=True)
        total, reported = sum(n for _, n in bins), 0
        for b, n in bins:
            reported += n
            if total * 10 ** (-b / BINS_PER_DECADE) <= false_share * reported:
                thresholds[band] = b
    return thresholds


def all_spans(text: str, thresholds: dict[int, int]) -> list[tuple[int, int, int]]:
    """Known spans and random strings as (start, kind number, end), by start."""
    known = known_spans(text)
    return sorted(
        known
        + [
            (start, 3, end)
            for start, end, p in long_strings(text, known)
            if _bin(p) >= thresholds.get(_band(end - start), MAX_BIN + 1)
        ]
    )


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end in spans)


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Secrets in the whole texts of ``docs`` (doc_id, text), one row per document.

    Spans read ``kind:start:end`` in code points, the end exclusive, in order of
    start and then kind. ``base_sha256`` is the hash of the spans of known form.
    A NULL text counts as empty and has no spans. Repeated or NULL doc_ids keep
    their rows; other columns are ignored.
    """
    thresholds = random_string_thresholds(docs, false_share)

    def scan(batch: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {name: [] for name in (
            "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans")}
        for text in batch["text"]:
            spans = all_spans(text or "", thresholds)
            for k, kind in enumerate(KINDS):
                out[f"n_{kind}"].append(sum(s[1] == k for s in spans))
            base = _joined([s for s in spans if s[1] < 3])
            out["base_sha256"].append(hashlib.sha256(base.encode()).hexdigest())
            out["spans"].append(_joined(spans))
        return out | {"doc_id": batch["doc_id"]}

    return map_texts(
        docs, ["doc_id", "text"], scan,
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "spans string, n_random bigint",
    )


def redact_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``.

    All rows and columns stay; a column ``n_chars`` follows the new text. A NULL text
    stays NULL.
    """
    thresholds = random_string_thresholds(docs, false_share)

    @F.pandas_udf("string")
    def redact(texts):
        def one(text):
            if text is None:
                return None
            parts, at = [], 0
            for start, _, end in all_spans(text, thresholds):
                if start >= at:
                    parts += [text[at:start], "[SECRET]"]
                at = max(at, end)
            return "".join(parts) + text[at:] if parts else text

        return texts.map(one)

    redacted = docs.withColumn("text", redact("text"))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))

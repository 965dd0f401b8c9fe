"""Groups of spelling variants: words one edit apart, led by their common form.

The letters of a word are taken as a set of (letter, how often seen before) pairs, a
binary vector. One inserted or deleted letter changes one element of it, one replaced
letter two. The elements are dealt to a few parts. Vectors that differ in at most two
elements are equal outside some two parts, so words are joined on signatures of what is
left without each two parts (each single part for words of unlike length). An edit also
leaves one half of the word as it was, so every signature contains a half. No near pair
is missed; each pair that meets is checked by its edit distance.
"""

from __future__ import annotations

import zlib
from functools import lru_cache
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import map_texts
from starmart.session import new_run_folder

LETTERS = "A-Za-zÀ-ÿ"
PARTS_REPLACED = 4  # parts of the letters for words of one length: six signatures a half
PARTS_MISSING = 2  # for words whose lengths differ by one: two signatures a half

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD = (1 << 64) - 1
_SIGNED = 1 << 63


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over the whole texts of ``docs``.

    Words are longest runs of Latin letters with only A-Z lower-cased. Shorter or rarer
    ones are left out. Texts that are NULL or empty have no words.
    """
    runs = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0)))
        .alias("run")
    )
    return (
        runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.translate("run", _CAPITALS, _CAPITALS.lower()).alias("word"))
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )


def _mixed(value: int) -> int:
    value = (value ^ (value >> 31)) * 0xBF58476D1CE4E5B9 & _WORD
    return (value ^ (value >> 29)) * 0x94D049BB133111EB & _WORD


@lru_cache(maxsize=1 << 16)
def _element(letter: str, seen: int) -> int:
    return _mixed((ord(letter) << 32) + seen + 1)


def _rests(word: str, parts: int, left_out: int) -> list[int]:
    """Sums over the letters outside each choice of ``left_out`` parts."""
    sums, seen = [0] * parts, {}
    for letter in word:
        seen[letter] = times = seen.get(letter, 0) + 1
        element = _element(letter, times)
        sums[(element >> 40) % parts] += element
    total = sum(sums)
    return [
        _mixed((total - sum(sums[p] for p in chosen) + 31 * n) & _WORD)
        for n, chosen in enumerate(combinations(range(parts), left_out))
    ]


def signatures(word: str) -> list[tuple[int, int]]:
    """(signature, side) pairs. Words of one length meet on side 0; a word on side 1
    meets words with one letter more on side 2."""
    found = []
    replaced, missing = _rests(word, PARTS_REPLACED, 2), _rests(word, PARTS_MISSING, 1)
    for side, length, rests in (
        (0, len(word), replaced), (1, len(word), missing), (2, len(word) - 1, missing)
    ):
        half = length // 2
        ends = (word[:half], word[len(word) - (length - half):])
        for which, end in enumerate(ends):
            start = _mixed((zlib.crc32(end.encode()) << 24) + (length << 2) + 2 * which + (side > 0))
            for rest in rests:
                key = (start + rest) & _WORD
                found.append((key - ((key & _SIGNED) << 1), side))
    return found


def _post(batch: dict[str, list]) -> dict[str, list]:
    out = {"signature": [], "side": [], "word": [], "n": []}
    for word, n in zip(batch["word"], batch["n"]):
        for signature, side in set(signatures(word)):
            out["signature"].append(signature)
            out["side"].append(side)
            out["word"].append(word)
            out["n"].append(n)
    return out


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of distinct words exactly one inserted, deleted or replaced code
    point apart: ``word``, ``near`` and the count ``near_n`` of the latter.

    ``words`` has one row per ``word``, with its count ``n``.
    """
    posted = map_texts(
        words, ["word", "n"], _post, "signature bigint, side int, word string, n bigint"
    )
    a, b = posted.where("side < 2").alias("a"), posted.where("side != 1").alias("b")
    meets = (
        (F.col("a.signature") == F.col("b.signature"))
        & (
            ((F.col("a.side") == 0) & (F.col("b.side") == 0) & (F.col("a.word") < F.col("b.word")))
            | ((F.col("a.side") == 1) & (F.col("b.side") == 2))
        )
        & (F.levenshtein("a.word", "b.word", 1) == 1)
    )
    pairs = a.join(b, meets).select(
        F.inline(
            F.array(
                F.struct(
                    F.col("a.word").alias("word"), F.col("b.word").alias("near"),
                    F.col("b.n").alias("near_n"),
                ),
                F.struct(
                    F.col("b.word").alias("word"), F.col("a.word").alias("near"),
                    F.col("a.n").alias("near_n"),
                ),
            )
        )
    )
    return pairs.distinct()


def spelling_variants(
    docs: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10
) -> DataFrame:
    """Every word of ``docs`` with the form that it is probably a misspelling of.

    Returns ``word``, its occurrences ``n``, the number of near words ``n_near``, its
    ``form`` with occurrences ``form_n``, and ``root``. The form is the near word with
    most occurrences (of equal ones the smallest by code point) if it occurs at least
    ``times`` as often as the word, else NULL. The root is the last word reached by
    following forms, the word itself without one. Only the column ``text`` is read. An
    input without words gives no rows.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or forms could lead in circles")
    spark = docs.sparkSession
    folder = new_run_folder(spark, "spelling")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    words = written(count_words(docs, min_length, min_count), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"),
    )
    is_form = -F.col("best.less") >= times * F.col("n")
    found = written(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "found",
    )
    # Counts grow at least twofold from form to form, so chains are short. Each round
    # doubles the part of every chain that is behind a word.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    round_ = 0
    while True:
        roots = written(roots, f"roots-{round_}")
        round_ += 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(further, "root")
        if longer.isEmpty():
            break
        roots = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")
        )
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

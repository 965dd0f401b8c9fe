"""Finding personal data in texts with Spark's own functions.

Patterns propose spans, checksums confirm them (Luhn for cards, mod 97 for bank
account numbers), and words just before a span raise its score. Patterns are
written without backtracking (possessive repeats, and a start that is either the
end of the last match or the first character of its run), so even a very long run
of letters or digits is read once.

Spark returns the matches of a pattern but not their places. These follow from
the text between the matches: a match starts where the texts and matches before
it end.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    hint: str  # a text without it has no match; "" for none
    context: str  # words that make the span likelier


EMAIL_CHARS = "A-Za-z0-9._%+-"
KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<![{EMAIL_CHARS}]))[{EMAIL_CHARS}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", "mail|contact|write to",
    ),
    Kind(
        "ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", ".", r"\bip\b|address|host|server|login",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", "card|visa|credit|debit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", "phone|tel|call|mobile|fax"),
    Kind(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", "",
        "iban|account|bank|transfer",
    ),
)
BASE_KINDS = 4
CONTEXT_CHARS = 40
RUN = 256  # matches placed together; appending to an array copies it
PIECE_CHARS = 1024  # context is cut from pieces, as cutting counts from the start
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right Luhn checksum."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")
        ),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether a bank account number (IBAN) has right check digits."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    return (
        F.aggregate(
            F.split(moved, ""),
            F.lit(0),
            lambda rest, c: F.when(c < "A", (rest * 10 + F.ascii(c) - 48) % 97).otherwise(
                (rest * 100 + F.ascii(c) - 55) % 97
            ),
        )
        == 1
    )


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return passes_mod97(value)
    return F.lit(True)


def _matches(kind: Kind) -> Column:
    """The matches in column ``__found``, each with the length of the text before it."""
    gaps = F.slice(F.split("__text", kind.pattern, -1), F.lit(1), F.size("__found"))
    return F.zip_with(
        gaps, "__found", lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))
    )


def _runs(matches: str) -> Column:
    """An array cut into arrays of :data:`RUN` elements."""
    last = F.floor((F.size(matches) - 1) / RUN).cast("int")
    return F.when(
        F.col(matches).isNotNull(),
        F.transform(F.sequence(F.lit(0), last), lambda n: F.slice(matches, n * RUN + 1, F.lit(RUN))),
    )


def _placed(run: Column, at: Column) -> Column:
    """Spans (start, end, value) of a run of matches that begins at ``at``."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def place(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.length(match["value"])
        span = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(
        run, F.struct(at.alias("at"), none.alias("spans")), place, lambda state: state["spans"]
    )


def _places(kind: Kind) -> Column:
    """Spans (start, end, value) of the matches in column ``__runs``."""
    length = lambda run: F.aggregate(
        run, F.lit(0), lambda total, match: total + match["gap"] + F.length(match["value"])
    )
    begins = F.aggregate(
        F.transform("__runs", length),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("begins")),
        lambda state, n: F.struct(
            (state["at"] + n).alias("at"),
            F.concat(state["begins"], F.array(state["at"])).alias("begins"),
        ),
        lambda state: state["begins"],
    )
    return F.filter(
        F.flatten(F.zip_with("__runs", begins, _placed)), lambda s: _valid(kind.name, s["value"])
    )


def _score(kind: Kind, span: Column) -> Column:
    """0.6 for a pattern, 0.2 more for a checksum, 0.2 more for words before it."""
    piece = F.floor(span["start"] / PIECE_CHARS).cast("int")
    near = F.concat(
        F.when(piece > 0, F.get("__pieces", piece - 1)).otherwise(""),
        F.coalesce(F.get("__pieces", piece), F.lit("")),
    )
    at = span["start"] % PIECE_CHARS + F.when(piece > 0, PIECE_CHARS).otherwise(0)
    from_ = F.greatest(at - CONTEXT_CHARS, F.lit(0))
    before = F.lower(F.substr(near, from_ + 1, at - from_))
    checked = 0.8 if kind.name in ("card", "iban") else 0.6
    return F.when(before.rlike(kind.context), checked + 0.2).otherwise(checked)


def _scored(kind: Kind) -> Callable[[Column], Column]:
    return lambda span: F.struct(
        F.concat_ws(
            ":", F.lit(kind.name), span["start"].cast("string"), span["end"].cast("string")
        ).alias("span"),
        F.round(_score(kind, span), 1).alias("score"),
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in the whole texts of ``docs`` (doc_id, text), a row per document.

    Returns the number of spans per kind, ``base_sha256`` (the hash of the email,
    ip, card and phone spans), ``spans`` with bank accounts as well, and their
    ``scores`` in the same order. Spans read ``kind:start:end`` in code points, the
    end exclusive, in the order of :data:`KINDS` and then of start.

    A NULL text counts as empty and has no spans. Repeated or NULL doc_ids keep
    their rows; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("__text")).withColumn(
        "__pieces",
        F.when(F.length("__text") <= PIECE_CHARS, F.array("__text")).otherwise(
            F.regexp_extract_all("__text", F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
        ),
    )
    for kind in KINDS:
        found = F.regexp_extract_all("__text", F.lit(kind.pattern), F.lit(0))
        if kind.hint:
            found = F.when(F.contains("__text", F.lit(kind.hint)), found)
        rows = rows.withColumn("__found", found)
        rows = rows.withColumn("__matches", F.when(F.size("__found") > 0, _matches(kind)))
        rows = rows.withColumn("__runs", _runs("__matches"))
        rows = rows.withColumn(kind.name, _places(kind))
        rows = rows.withColumn(
            f"{kind.name}_scored",
            F.transform(kind.name, _scored(kind)),
        ).drop("__found", "__matches", "__runs", kind.name)

    def joined(kinds: tuple[Kind, ...]) -> Column:
        return F.concat_ws(",", *[F.col(f"{k.name}_scored")["span"] for k in kinds])

    none = F.array().cast("array<double>")
    return rows.select(
        "doc_id",
        *[
            F.greatest(F.coalesce(F.size(f"{k.name}_scored"), F.lit(0)), F.lit(0))
            .cast("bigint").alias(f"n_{k.name}")
            for k in KINDS[:BASE_KINDS]
        ],
        F.sha2(joined(KINDS[:BASE_KINDS]), 256).alias("base_sha256"),
        joined(KINDS).alias("spans"),
        F.concat(
            *[F.coalesce(F.col(f"{k.name}_scored")["score"], none) for k in KINDS]
        ).alias("scores"),
    )

"""Toxic text by a lexicon that also catches misspelled terms.

The lexicon is learnt from labelled documents: words, and stems of words, that
occur in toxic documents far more often than chance allows and hardly in others.
It is kept as a trie. A Levenshtein automaton run along the trie accepts every word
within a small edit distance of a term. The two are intersected step by step while
words are read, and each step is kept, so most words are refused after two or three
letters.

A term found is weighed by how exact it is, how surely it marks toxic text, and the
words around it: quoted or reported speech counts less, direct address more.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import map_texts

MAX_SAMPLE = 20_000  # labelled documents the lexicon is learnt from
STEM_LENGTHS = range(4, 9)
MAX_KEPT_WORDS = 500_000
MARKS = ".,;:!?\"'()[]{}<>|*&%$#@~_-+=/\\“”„‘’«»"
WORD = re.compile(r"[^\W_]+")
REPORTED = {"said", "says", "called", "quoted", "quote", "wrote", "term", "word"}
ADDRESSED = {"you", "your", "youre", "u"}
WINDOW = 5
DOUBT = 6  # toxic documents whose weight a term must exceed to be trusted at all
BACKGROUND = 0.02  # score of a document without any term


class TermMatcher:
    """Words within an edit distance of the terms of a lexicon.

    ``terms`` maps a term to the number of edits allowed. A term that ends in ``*``
    is a stem and matches words that begin with it.
    """

    def __init__(self, terms: dict[str, int]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[tuple[str, bool] | None] = [None]
        self.edits = [0]  # most edits any term below a node allows
        for term, edits in terms.items():
            node, stem = 0, term.endswith("*")
            self.edits[0] = max(self.edits[0], edits)
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                    self.edits.append(0)
                node = self.children[node][letter]
                self.edits[node] = max(self.edits[node], edits)
            self.ends[node] = (term, stem)
        self.allowed = terms
        # A state holds, for every trie node in reach, the edits spent to get there.
        self.states: dict[tuple, int] = {}
        self.steps: list[dict[str, int]] = []
        self.content: list[dict[int, int]] = []
        self.at_once: list[tuple[int, str] | None] = []
        self.at_end: list[tuple[int, str] | None] = []
        self.dead = self._state({})
        self.start = self._state({0: 0})

    def _state(self, spent: dict[int, int]) -> int:
        queue = list(spent)
        for node in queue:  # letters of the term left out of the word
            for child in self.children[node].values():
                edits = spent[node] + 1
                if edits <= self.edits[child] and edits < spent.get(child, 99):
                    spent[child] = edits
                    queue.append(child)
        key = tuple(sorted(spent.items()))
        if key not in self.states:
            self.states[key] = len(self.steps)
            self.steps.append({})
            self.content.append(spent)
            reached = [
                (edits, *self.ends[node])
                for node, edits in spent.items()
                if self.ends[node] and edits <= self.allowed[self.ends[node][0]]
            ]
            self.at_end.append(min(((e, t) for e, t, _ in reached), default=None))
            self.at_once.append(min(((e, t) for e, t, stem in reached if stem), default=None))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.edits[node] and edits < after.get(node, 99):
                after[node] = edits

        for node, edits in self.content[state].items():
            reach(node, edits + 1)  # a letter too many
            for expected, child in self.children[node].items():
                reach(child, edits + (expected != letter))
        self.steps[state][letter] = found = self._state(after)
        return found

    def match(self, word: str) -> tuple[int, str] | None:
        """The nearest term and its edits: (edits, term), or None."""
        state, stem = self.start, None
        for letter in word:
            after = self.steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if state == self.dead:
                return stem
            if (found := self.at_once[state]) and (stem is None or found < stem):
                stem = found
        end = self.at_end[state]
        return min(end, stem) if end and stem else end or stem


def distinct_words(text: str | None) -> set[str]:
    """The words of a text in lower case, without marks around them."""
    return {w.strip(MARKS) for w in set((text or "").lower().split())} - {""}


def _terms(word: str) -> list[str]:
    """A word and its stems."""
    return [word] + [word[:n] + "*" for n in STEM_LENGTHS if n < len(word)]


def sample_labelled(docs: DataFrame, labelled: DataFrame, path: str) -> DataFrame:
    """Distinct words and label of about :data:`MAX_SAMPLE` labelled documents.

    They are chosen by a hash of doc_id. Copies would make any rare word look telling,
    so of documents with the same words and label one counts. The sample is bounded, so
    its ids are sent to all tasks and texts don't move.
    """

    def words_of(batch: dict[str, list]) -> dict[str, list]:
        return {"words": [sorted(distinct_words(t)) for t in batch["text"]], "toxic": batch["toxic"]}

    labelled = labelled.where(F.col("toxic").isin(0, 1)).dropDuplicates(["doc_id"])
    parts = 1_000_000
    share = parts * MAX_SAMPLE // max(1, labelled.count())
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < share)
    map_texts(
        docs.select("doc_id", "text").join(
            F.broadcast(chosen.select("doc_id", F.col("toxic").cast("int"))), "doc_id"
        ),
        ["text", "toxic"], words_of, "words array<string>, toxic int",
    ).dropDuplicates(["words", "toxic"]).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Terms that mark toxic text, with the trust in each (0 to 1).

    ``sample`` has words and toxic (0 or 1). A term found in n toxic documents and
    hardly any other is there by chance with (share of toxic)^n; it is taken when not
    even one of all candidates would be expected to do so. The toxic documents that
    the terms so far explain are then left out and the rest searched again, which
    brings out terms of rarer languages.
    """
    lexicon: dict[str, float] = {}
    while True:
        known = dict(lexicon)

        def count(batch: dict[str, list], known: dict[str, float] = known) -> dict[str, list]:
            counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
            for words, toxic in zip(batch["words"], batch["toxic"]):
                terms = {t for w in words for t in _terms(w)}
                if not toxic or known.keys().isdisjoint(terms):
                    counts[""][toxic] += 1
                    for term in terms:
                        counts[term][toxic] += 1
            return {
                "term": list(counts), "clean": [c for c, _ in counts.values()],
                "toxic": [t for _, t in counts.values()],
            }

        counts = (
            map_texts(sample, ["words", "toxic"], count, "term string, clean bigint, toxic bigint")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where("toxic >= 3")
        ).persist()
        total = counts.where("term = ''").first()
        if not total or not total["clean"]:
            return lexicon
        surprise = math.log((total["clean"] + total["toxic"]) / total["toxic"])
        least = math.log(counts.count() + 1) / surprise
        telling = counts.where(
            (F.col("term") != "") & (F.col("toxic") >= least)
            & (F.col("clean") <= 0.02 * F.col("toxic"))
        )
        # Few terms are so one-sided; shorter stems stand for all that begin with them.
        for r in telling.orderBy(F.length("term"), "term").toLocalIterator():
            word = r["term"].rstrip("*")
            if not any(word[:n] + "*" in lexicon for n in STEM_LENGTHS if n <= len(word)):
                lexicon[r["term"]] = max(0.0, 1 - DOUBT / (r["toxic"] + 2) - r["clean"] / r["toxic"])
        counts.unpersist()
        if len(lexicon) == len(known):
            return lexicon


def allowed_edits(term: str) -> int:
    """No edits in terms under five letters, one in longer ones, two from ten on."""
    letters = len(term.rstrip("*"))
    return 0 if letters < 5 else 1 if letters < 10 else 2


def misleading_edits(sample: DataFrame, lexicon: dict[str, float]) -> set[str]:
    """Terms whose misspellings turn up in clean documents of the sample."""

    def find(batch: dict[str, list]) -> dict[str, list]:
        matcher = TermMatcher({t: allowed_edits(t) for t in lexicon})
        words = {w for ws in batch["words"] for w in ws}
        return {"term": list({m[1] for w in words if (m := matcher.match(w)) and m[0]})}

    found = map_texts(sample.where("toxic = 0"), ["words"], find, "term string")
    return {r["term"] for r in found.distinct().collect()}


def _context_weight(words: list[str], at: int, quoted: bool) -> float:
    near = set(words[max(0, at - WINDOW) : at + WINDOW + 1])
    weight = 0.35 if quoted or near & REPORTED else 1.0
    return min(1.0, weight * (1.5 if near & ADDRESSED else 1.0))


class ToxicityScorer:
    """Scores texts with a lexicon; made once per task."""

    def __init__(self, lexicon: dict[str, float], exact_only: set[str]):
        self.lexicon = lexicon
        self.matcher = TermMatcher(
            {t: 0 if t in exact_only else allowed_edits(t) for t in lexicon}
        )
        self.known: dict[str, tuple[int, str] | None] = {}

    def _match(self, word: str) -> tuple[int, str] | None:
        if word in self.known:
            return self.known[word]
        found = self.matcher.match(word)
        if len(self.known) < MAX_KEPT_WORDS:
            self.known[word] = found
        return found

    def score(self, text: str | None) -> tuple[float, int]:
        """The score of a whole text and the number of places with a term."""
        match = self._match
        if not text or not any([match(w) for w in distinct_words(text)]):
            return BACKGROUND, 0
        lower = text.lower()
        spans = list(WORD.finditer(lower))
        words = [m[0] for m in spans]
        innocent, places = 1 - BACKGROUND, 0
        at = quotes = 0  # quotation marks from the start of the line up to ``at``
        for i, span in enumerate(spans):
            if found := match(words[i]):
                edits, term = found
                start, end = span.span()
                line = lower.rfind("\n", at, start) + 1
                quotes = lower.count('"', line, start) if line else quotes + lower.count('"', at, start)
                at = start
                weight = _context_weight(
                    words, i, quotes % 2 == 1 and lower.find('"', end, end + 200) >= 0
                )
                innocent *= 1 - 0.9 * self.lexicon[term] * weight * 0.8**edits
                places += 1
        return 1 - innocent, places


def score_toxicity(docs: DataFrame, labelled: DataFrame, work_folder: str) -> DataFrame:
    """Score every document of ``docs`` (doc_id, text) for toxicity, from 0 to 1.

    ``labelled`` (doc_id, toxic) names the documents to learn the lexicon from; what is
    kept of them is written to ``work_folder``. A
    NULL or empty text, or one without any term, has the score
    :data:`BACKGROUND`, as have all without toxic and clean labels to learn from.
    Repeated or NULL doc_ids keep their rows; other columns are ignored.
    """
    sample = sample_labelled(docs, labelled, f"{work_folder}/sample")
    lexicon = learn_lexicon(sample)
    exact_only = misleading_edits(sample, lexicon) if lexicon else set()
    scorer: list[ToxicityScorer] = []

    def score(batch: dict[str, list]) -> dict[str, list]:
        if not scorer:
            scorer.append(ToxicityScorer(lexicon, exact_only))
        scores = [scorer[0].score(t) for t in batch["text"]]
        return {
            "doc_id": batch["doc_id"], "score": [s for s, _ in scores],
            "n_terms": [n for _, n in scores],
        }

    return map_texts(docs, ["doc_id", "text"], score, "doc_id bigint, score double, n_terms bigint")

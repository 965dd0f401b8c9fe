"""Scans of texts against plain readings of their patterns, on random made-up text."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from starmart.llm import credentials, pii, toxicity


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) < 256 for p in t.split("."))),
    "card": (
        r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(digits_of(t)) <= 19 and luhn(digits_of(t))
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits_of(t)) <= 15),
}
SECRETS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def hashed(spans) -> str:
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def random_texts(pieces: list[str], count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(pieces, k=rng.choice([3, 30, 300, 3000]))) for _ in range(count)]


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_personal_data_equals_the_plain_patterns(spark):
    pieces = ["a.b", "@", "x-y.", ".", "1", "25", "255.", "10.0.0.1", "-", " ", "+4", "(0)", "é", "😀",
              "4111 1111 1111 1111", "+44 20 7946 0958", "mail ", "\n", "İ"]
    texts = random_texts(pieces, 200, 1)
    rows = {r["doc_id"]: r for r in pii.find_personal_data(docs_of(spark, texts)).collect()}
    found = dict.fromkeys(PERSONAL, 0)
    for i, text in enumerate(texts):
        spans = [
            (kind, *m.span()) for kind, (pattern, valid) in PERSONAL.items()
            for m in re.finditer(pattern, text) if valid(m[0])
        ]
        assert rows[i]["base_sha256"] == hashed(spans), ascii(text)
        for kind in PERSONAL:
            found[kind] += rows[i][f"n_{kind}"]
    assert min(found.values()) > 100


def test_context_is_found_in_long_texts(spark):
    """Words up to 40 characters before a span count, wherever the span lies."""
    texts = ["é" * n + "mail" + " " * gap + "a@b.cd" for n in (0, 980, 1010, 1019, 5000) for gap in (1, 36, 37)]
    rows = pii.find_personal_data(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r["scores"] for r in rows] == [[0.8], [0.8], [0.6]] * 5


def test_secrets_equal_the_plain_patterns(spark):
    pieces = ["password", "Token", "api_key", "APIKEY", '"', "'", " ", ":", "=", "abc", "0f", "AKIA", "é",
              "deadbeef0123456789abcdef", "A1B2C3D4E5F6G7H8", "-", "\n", "İ", "K"]
    texts = random_texts(pieces, 200, 2)
    rows = {r["doc_id"]: r for r in credentials.find_secrets(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = sorted(
            (m.start(), n, kind, m.end()) for n, (kind, (pattern, valid)) in enumerate(SECRETS.items())
            for m in re.finditer(pattern, text) if valid(m)
        )
        assert rows[i]["base_sha256"] == hashed((k, a, b) for a, _, k, b in spans), ascii(text)
    assert all(sum(r[f"n_{kind}"] for r in rows.values()) > 100 for kind in SECRETS)


def test_quotation_is_told_by_the_marks_of_the_line():
    scorer = toxicity.ToxicityScorer({"zorgwit": 0.9}, set())  # an invented insult
    quoted, plain = scorer.score('a "zorgwit" b')[0], scorer.score("a zorgwit b")[0]
    assert quoted < plain
    far = " x" * 20
    for text, weights in {
        f'"a zorgwit" {far} zorgwit {far} "zorgwit"': [quoted, plain, quoted],
        f'an open " mark {far}\n zorgwit {far} "': [plain],
        f'x\n"zorgwit"\n{far} zorgwit {far}\n"zorgwit {far} zorgwit"': [quoted, plain, quoted, quoted],
    }.items():
        innocent = 1 - toxicity.BACKGROUND
        for score in weights:
            innocent *= (1 - score) / (1 - toxicity.BACKGROUND)
        assert scorer.score(text) == (pytest.approx(1 - innocent), len(weights))


@pytest.mark.parametrize("scan", ["personal data", "secrets", "toxicity"])
def test_time_grows_with_the_length_of_a_text(spark, scan):
    """Four times the matches take well under sixteen times as long."""
    scorer = toxicity.ToxicityScorer({"zorgwit": 0.9}, set())
    rng = random.Random(3)

    def seconds(n: int) -> float:
        if scan == "toxicity":
            text = 'zorgwit or "other" words ' * n
            run = lambda: scorer.score(text)
        elif scan == "secrets":
            text = " ".join(f"{rng.getrandbits(160):040x} {'Ab3' * 10}" for _ in range(n))
            run = lambda: credentials.all_spans(text, {})
        else:
            docs = docs_of(spark, [f"a{'b' * 5}@c.de " * n])
            run = lambda: pii.find_personal_data(docs).collect()
        run()
        times = []
        for _ in range(2):
            start = time.perf_counter()
            run()
            times.append(time.perf_counter() - start)
        return min(times)

    assert seconds(40_000) < 9 * seconds(10_000)

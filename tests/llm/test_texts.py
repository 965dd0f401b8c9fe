"""Operators on texts, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import credentials, mixing, near_duplicates, packing, pii, quality, toxicity
from starmart.session import new_run_folder

DOCS = "doc_id bigint, text string, lang string, source string, n_chars int, spans string"


def docs_of(spark, texts):
    """Documents with a column that clashes with a result's name."""
    rows = [(i, t, "en", "web", len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_personal_data(spark):
    # Invented people and numbers; the card and account numbers are public samples.
    text = (
        "Ünï mail a.b@c.de, card 4111 1111 1111 1111, phone +44 (20) 7946-0958, "
        "ip 10.0.0.255 not 10.0.0.256, account GB82 WEST 1234 5698 7654 32"
    )
    rows = {r["doc_id"]: r for r in pii.find_personal_data(
        docs_of(spark, [text, None, "", text, "1" * 50_000 + " " + "a" * 50_000, "4111 1111 1111 1112"])
    ).collect()}
    found = [s.split(":") for s in rows[0]["spans"].split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in found] == [
        ("email", "a.b@c.de"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+44 (20) 7946-0958"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert rows[0]["scores"] == [0.8, 0.8, 1.0, 0.8, 1.0]
    assert rows[3]["spans"] == rows[0]["spans"]
    assert all(rows[i]["spans"] == "" and rows[i]["n_card"] == 0 for i in (1, 2, 4, 5))
    assert pii.find_personal_data(docs_of(spark, [])).count() == 0


def test_secrets_and_redaction(spark):
    # All credentials here are invented.
    rng = random.Random(1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=40)) for _ in range(30)]
    texts = [f"see {k} here" for k in keys] + [
        'My_Password = "hunter22" and token: abc', "abcdefghijklmnopqrstuvwxyz0123456789",
        "incomprehensibilities-of-long-words_in_names", None, "", "AKIA" + "A1" * 8, "ab" * 12,
    ]
    docs = docs_of(spark, texts)
    rows = {r["doc_id"]: r["spans"] for r in credentials.find_secrets(docs).collect()}
    assert sum(rows[i] == "random:4:44" for i in range(30)) >= 27
    assert rows[30] == "assign:3:23"
    assert rows[31] == rows[32] == rows[33] == rows[34] == ""
    assert rows[35] == "access:0:20" and rows[36] == "hex:0:24"
    clean = {r["doc_id"]: r for r in credentials.redact_secrets(docs).collect()}
    assert clean[30]["text"] == "My_[SECRET]\" and token: abc" and clean[33]["text"] is None
    assert clean[34]["text"] == "" and len(clean) == len(texts)
    assert credentials.find_secrets(docs_of(spark, [])).count() == 0


def test_packing_is_a_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    rng = random.Random(3)
    words = ["the", "Straße", "don't", "3.14", "naïve,", "ΑΣ", "x\ty", "é", "<|endoftext|>", "||"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 50, 900, 5000]))) for _ in range(60)]
    texts += [None, "", "  \n "]
    rows = packing.pack_documents(docs_of(spark, texts).coalesce(1), path, 512, with_ids=True).collect()
    whole = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            at += r["length"]
            assert r["ids"] == ids[r["start"] : at]
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"] : at], "<u4").tobytes())
        assert at == len(ids)
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 512
    assert sum(filled.values()) > 0.97 * 512 * len(filled)
    assert packing.pack_documents(docs_of(spark, []), path).count() == 0


def test_every_character_has_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words, whole = packing.WordTokenizer(path), Tokenizer.from_file(path)
    characters = [chr(c) for c in range(0x3000)] + [chr(c) for c in range(0x3000, 0x110000, 97)]
    texts = [f"a {c} b{c}d" for c in characters if not "\ud800" <= c <= "\udfff"]
    for text, plain in zip(texts, whole.encode_batch(texts, add_special_tokens=False)):
        assert words.encode(text) == np.array(plain.ids, "<u4").tobytes(), ascii(text)


def test_windows_rise_when_capacity_is_exceeded():
    assert sorted(map(sorted, packing.balance([8, 7, 6, 5, 4], 2))) == [[0, 2], [1, 3, 4]]
    groups = packing.balance_within([6, 6, 6], 10)  # 18 would fit two windows, but no pair fits one
    assert sorted(map(len, groups)) == [1, 1, 1]


def test_near_copies_are_left_out_and_columns_stay(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(1, text, 7, "a", True), (2, text + " more", 8, "b", False), (3, "other text", 9, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, map int, bits string, marked boolean")
    kept = near_duplicates.without_copies(docs, new_run_folder(spark, "test-copies"))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def brute_components(texts, words=4, percent=80):
    """Groups by comparing all pairs of word-shingle sets."""
    sets = []
    for t in texts:
        w = "".join(c.lower() if c.isascii() else c for c in t or "").split()
        n = min(words, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("block", [1024, 16])
def test_near_duplicates_equal_brute_force(spark, scratch, monkeypatch, block):
    """Also with blocks so small that a group of copies needs several."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "LEADERS", 4)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    texts: list = [None, "", " \t", "one two", "One TWO", "one two three"]
    for copies in (1, 2, 5, 60):
        base = rng.choices(vocabulary, k=150)
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randrange(7)):
                text[rng.randrange(150)] = rng.choice(vocabulary)
            texts.append(" ".join(text))
    texts += [texts[-1], " ".join(rng.choices(vocabulary, k=20_000))]
    template = rng.choices(vocabulary, k=100)
    for own in (10, 12, 14, 16, 40):  # pages around a template, some with a near copy
        for _ in range(30):
            page = template + rng.choices(vocabulary, k=own)
            texts += [" ".join(page + rng.choices(vocabulary, k=n)) for n in rng.choice([[0], [0, 5]])]
    rows = near_duplicates.near_duplicates(docs_of(spark, texts), scratch + "/work").collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(brute_components(texts)))
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_links_are_found_whatever_lists_show(spark, scratch, monkeypatch):
    """Near copies that never stand side by side in a sorted list are linked, too."""
    def none(batches):
        for batch in batches:
            yield batch.slice(0, 0).select(["doc_id", "list"]).rename_columns(["a", "b"])

    monkeypatch.setattr(near_duplicates, "_neighbours", none)
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(300)]
    texts: list = [None, "one two three", "one two three"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randrange(8, 90))
        texts += [" ".join(base[: len(base) - cut] + ["end"] * (cut > 3)) for cut in (0, 1, 2, 4, 9)]
    rows = near_duplicates.near_duplicates(docs_of(spark, texts), scratch + "/work").collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(brute_components(texts)))


def test_a_pair_with_unlike_signatures_is_linked(spark, scratch):
    """Eight of ten shingles are shared, yet only 14 of 32 signature coordinates."""
    words = [f"7140x{i}" for i in range(13)]
    docs = docs_of(spark, [" ".join(words[:-1]), " ".join(words[1:]), "other text"])
    rows = near_duplicates.near_duplicates(docs, scratch + "/work").collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {0: 0, 1: 0, 2: 2}


def test_a_copy_with_an_unlike_signature_is_left_out(spark):
    words = [f"7140x{i}" for i in range(13)]
    docs = docs_of(spark, [" ".join(words[:-1]), " ".join(words[1:]), "other text"])
    kept = near_duplicates.without_copies(docs, new_run_folder(spark, "test-unlike"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2]


def test_sets_alike_enough_meet_in_their_rarest_shingles():
    rng = np.random.default_rng(1)
    met = 0
    for _ in range(3000):
        both = rng.permutation(60).astype(np.uint64)
        a, b = np.sort(both[: rng.integers(1, 50)]), np.sort(both[rng.integers(0, 12) : rng.integers(13, 60)])
        common = np.sort(rng.choice(60, 20, replace=False)).astype(np.uint64)
        counts = rng.integers(1, 9, 20)
        if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
            if len(a) > len(b):
                a, b = b, a
            rare, n = near_duplicates.rarest_shingles(a, common, counts, 80)
            assert set(rare[:n]) & set(near_duplicates.rarest_shingles(b, common, counts, 80)[0])
            met += 1
    assert met > 50


def test_sets_alike_enough_have_a_segment_in_common():
    rng = np.random.default_rng(2)
    met = 0
    for percent in (40, 80, 95):
        for _ in range(2000):
            every = rng.integers(0, 1 << 63, rng.integers(2, 140), np.uint64) * np.uint64(2)
            cut = rng.integers(0, len(every) // 4 + 1, 2)
            a, b = np.unique(every[cut[0] :]), np.unique(every[: len(every) - cut[1]])
            common = np.sort(rng.choice(every, len(every) // 2, replace=False))
            counts = rng.integers(3, 20_000, len(common))
            if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
                keys = [set(near_duplicates.segment_keys(s, common, counts, percent)) for s in (a, b)]
                assert keys[0] & keys[1]
                met += 1
    assert met > 1000


def test_documents_with_one_phrase_in_common_are_not_compared(spark, scratch):
    """However many phrases unlike documents share, they make no pairs."""
    rng = random.Random(7)
    texts = []
    for i in range(600):
        own = [f"d{i}x{rng.randrange(10**6)}" for _ in range(60)]
        texts.append(" ".join(own[:30] + f"phrase {i // 2} of two".split() + own[30:]))
    rows = near_duplicates.near_duplicates(docs_of(spark, texts), scratch + "/work").collect()
    assert all(r["kept"] for r in rows)
    assert spark.read.parquet(scratch + "/work/shared").count() <= 12


def test_template_pages_stay_in_their_blocks(spark, scratch):
    """Pages with two thirds of their text in common, but no copies of each other."""
    template = " ".join(f"t{i}" for i in range(200))
    own = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(100)), lambda i: F.hash("id", i)), " ")
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit(template + " "), own).alias("text"))
    docs = docs.union(docs.where("doc_id < 40").selectExpr("doc_id + 5000", "text || ' end'"))
    rows = near_duplicates.near_duplicates(docs, scratch + "/work").collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i % 5000 for i in range(5040)}
    assert spark.read.parquet(scratch + "/work/visits").count() <= 80


def test_near_duplicates_of_nothing(spark, scratch):
    assert near_duplicates.near_duplicates(docs_of(spark, []), scratch + "/work").count() == 0


def test_quality_on_held_out_rows(spark, scratch):
    # Made-up text: good documents are sentences, bad ones are marks and repeats.
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9)))
    good = [" ".join(word() for _ in range(rng.randint(40, 200))) + "." for _ in range(300)]
    bad = [" ".join([word() + "&&& ###"] * rng.randint(40, 200)) for _ in range(100)]
    docs = docs_of(spark, good + bad + [None, ""])
    trusted = spark.range(0, 150).withColumnRenamed("id", "doc_id")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, trusted, scratch + "/f").collect()}
    assert np.mean([scores[i] >= 0.3 for i in range(150, 300)]) > 0.95
    assert np.mean([scores[i] < 0.3 for i in range(300, 400)]) > 0.95
    assert 0 <= scores[400] <= 1 and scores[400] == scores[401]
    # Rows that share an id, or have none, are judged each by its own text.
    again = docs.where("doc_id in (160, 310)").selectExpr("cast(null as bigint) doc_id", "* except (doc_id)")
    shared = docs.where("doc_id = 310").withColumn("doc_id", F.lit(170).cast("bigint"))
    mixed = docs.union(again).union(shared).withColumn("map_bits", F.lit("own"))
    kept = quality.keep_good(mixed, trusted, 0.3, scratch + "/k")
    assert kept.columns == mixed.columns
    texts = [*good, *bad, None, "", good[160], bad[10], bad[10]]
    ids = [*range(402), None, None, 170]
    by_text = {t: scores[i] >= 0.3 for i, t in enumerate(texts[:402])}
    expected = [(i, t) for i, t in zip(ids, texts) if by_text[t]]
    assert sorted(map(str, expected)) == sorted(str((r["doc_id"], r["text"])) for r in kept.collect())
    assert quality.keep_good(docs, trusted.limit(0), 0.3, scratch + "/l").count() == 402
    assert quality.keep_good(docs.limit(0), trusted, 0.3, scratch + "/m").count() == 0
    none = quality.score_quality(docs, trusted.limit(0), scratch + "/g")
    assert none.where("score = 0.5").count() == 402


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_accepts_exactly_the_words_within_reach():
    rng = random.Random(2)
    terms = {"abcab": 1, "bbbaaacccb": 2, "cab": 0}
    matcher = toxicity.TermMatcher(terms)
    for _ in range(20_000):
        base = list(rng.choice(list(terms)))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(base) + 1)
            base[at : at + rng.randrange(2)] = rng.choices("abc", k=rng.randrange(2))
        word = "".join(base)
        near = [(d, t) for t, k in terms.items() if (d := edit_distance(word, t)) <= k]
        assert matcher.match(word) == (min(near) if near else None), word
    assert toxicity.TermMatcher({"stem*": 0}).match("stemming") == (0, "stem*")


def test_toxicity_on_held_out_rows(spark, scratch):
    # Invented insults in made-up text.
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("etaoinshr", k=rng.randint(3, 7)))
    texts = []
    for i in range(400):
        words = [word() for _ in range(60)]
        if i % 4 == 0:
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(["zorgwit", "blumpkopf"])
        texts.append(" ".join(words))
    texts += ["you zorgwjt and blumpkopff zorgwit", 'he said "zorgwjt"', None, ""]
    docs = docs_of(spark, texts)
    labels = spark.range(0, 200).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels, scratch + "/t").collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(200, 400))
    assert scores[400] > 0.5 > scores[401]
    assert scores[402] == scores[403] == toxicity.BACKGROUND


def test_only_copies_are_left_out_of_the_lexicon_sample(spark, scratch):
    rng = random.Random(4)
    texts = [" ".join(["shared", *rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)]) for _ in range(200)]
    texts += [t.upper() for t in texts[:50]]
    labels = spark.range(len(texts)).select(F.col("id").alias("doc_id"), F.lit(0).alias("toxic"))
    sample = toxicity.sample_labelled(docs_of(spark, texts), labels, scratch + "/s")
    kept = [frozenset(r["words"]) for r in sample.collect()]
    assert len(kept) == len(set(kept))
    assert set(kept) == {frozenset(toxicity.distinct_words(t)) for t in texts}


def largest_deviation(order, weights):
    """From the target slots, in blocks, until the first source runs out."""
    ends = [np.flatnonzero(order == s)[-1] + 1 for s in range(len(weights))]
    slots = np.arange(1, min(ends) + 1)
    shares = np.array(weights) / sum(weights)
    return max(
        np.abs(np.cumsum(order[: len(slots)] == s) - share * slots).max()
        for s, share in enumerate(shares)
    )


def test_mix_stays_within_a_block_of_its_targets(spark):
    blocks, weights = np.array([5000, 900, 700, 50]), np.array([0.4, 0.3, 0.2, 0.1])
    source, number = mixing.order_blocks(blocks, weights)
    assert sorted(zip(source, number)) == [(s, j) for s in range(4) for j in range(blocks[s])]
    seen = np.zeros(4)
    for slot in range(500):  # until the smallest source runs out
        seen[source[slot]] += 1
        assert all(abs(seen - weights * (slot + 1)) < 1)
    rows = [(i, None if i % 7 == 0 else f"s{i % 3}") for i in range(100)] + [(1, "s1"), (None, "s1")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string")
    assert sorted(map(str, mixing.mix_sources(docs).select("doc_id", "source").collect())) == sorted(
        map(str, docs.collect())
    )
    assert mixing.mix_sources(docs, {"s0": 1.0, "unknown": 2.0}).count() == 102
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_stays_within_a_block_of_its_targets_in_long_mixes():
    blocks = np.array([13_021] + [1303] * 20)
    assert largest_deviation(mixing.order_blocks(blocks, blocks**0.5)[0], blocks**0.5) < 1
    weights = np.array([0.5, 0.4998, 0.0002])  # the last source is due once in 5000 slots
    order, _ = mixing.order_blocks(np.array([10_000, 10_000, 4]), weights)
    assert largest_deviation(order, weights) < 1


def test_mix_stays_within_256_documents_of_its_targets(spark):
    """Over a million documents, until the first source runs out."""
    source = F.when(F.col("id") % 10 < 6, "hot").when(F.col("id") % 10 < 9, "b")
    docs = spark.range(1_000_000).select(F.col("id").alias("doc_id"), source.alias("source"))
    blocks = mixing.mix_sources(docs).groupBy("mix_slot", "source").count().orderBy("mix_slot").collect()
    weights = {"hot": 600_000**0.5, "b": 300_000**0.5, None: 100_000**0.5}
    seen, left = dict.fromkeys(weights, 0), {"hot": 600_000, "b": 300_000, None: 100_000}
    for n, block in enumerate(blocks):
        seen[block["source"]] += block["count"]
        if seen[block["source"]] == left[block["source"]]:
            break
        placed = sum(seen.values())
        assert all(abs(seen[s] - placed * w / sum(weights.values())) < 256 for s, w in weights.items())
    assert n > 1000


def test_every_source_of_a_mix_has_its_own_weight(spark):
    """Of 151 sources, 150 are equal: each comes once in every round of the small ones."""
    rows = spark.range(150 * 512 + 20_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 150 * 512, F.concat(F.lit("s"), F.col("id") % 150)).otherwise("hot").alias("source"),
    )
    slots = mixing.mix_sources(rows).groupBy("source").agg(
        F.count_distinct("mix_slot").alias("blocks"), F.min("mix_slot").alias("first")
    ).collect()
    assert {r["blocks"] for r in slots if r["source"] != "hot"} == {512 // mixing.BLOCK_DOCS}
    half = sum(r["blocks"] for r in slots) / 2
    assert len(slots) == 151 and all(r["first"] <= half for r in slots)


def test_quality_sample_is_the_lowest_hashes_at_any_size(spark):
    width = len(quality.FEATURES)
    rows = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.array_repeat(F.col("id").cast("double"), width).alias("features")
    )
    hashes = rows.select("doc_id", F.xxhash64("doc_id").alias("h")).collect()
    lowest = [r["doc_id"] for r in sorted(hashes, key=lambda r: r["h"])]
    assert quality._sample(rows, 500)[0][:, 0].tolist() == lowest[:500]
    assert quality._sample(rows, 30_000)[0][:, 0].tolist() == lowest
    assert quality._sample(rows.limit(0), 500)[0].shape == (0, width)


def test_share_of_good_documents_and_their_level_from_counts():
    rng = np.random.default_rng(5)
    bins = lambda x: np.histogram(x, quality.BIN_EDGES)[0].astype(float)
    good, bad = rng.normal(2, 1, 40_000), rng.normal(-3, 1, 15_000)
    mixed = np.r_[rng.normal(2, 1, 35_000), bad]
    assert abs(quality.estimate_prior(bins(good), bins(mixed)) - 0.7) < 0.03
    assert quality.estimate_prior(bins(good[:5]), bins(mixed)) == 0.5
    for n in (1, 2, 300, 40_000):
        net = quality.Network(0, 1, None, None, None, None)
        net.accept_at(0.5, bins(good[:n]))
        assert abs(net.shift - (np.quantile(good[:n], quality.MISSED) - quality.MARGIN)) < 0.03

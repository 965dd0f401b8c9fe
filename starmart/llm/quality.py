"""A quality classifier learnt from good examples and unlabelled text.

Only documents known to be good are trusted; the rest of the corpus is an
unlabelled mixture. With the share ``prior`` of good documents in that mixture,
the loss on bad documents can be had without any bad example: the loss of calling
unlabelled text bad, less the part due to the good documents in it. That
difference must not turn negative, or the model would only learn the good examples
by heart; where a batch makes it negative, the step is taken to undo it
(non-negative unbiased risk).

The risk settles how documents rank. Where to cut follows from the good examples, too:
almost all of them must pass the level at which documents are accepted.

The model is a small neural network over counts of characters, words and repeats.
It is fitted on bounded samples. Everything else covers all documents: features, scores,
the share of good documents and the level that good ones pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import map_texts, marked_by_ids
from starmart.session import written

FEATURES = (
    "log_words", "word_length", "long_words", "distinct_words", "commonest_word",
    "repeated_pairs", "distinct_lines", "capitals", "digits", "marks", "odd_marks",
    "double_marks", "spaces", "sentence_ends",
)
MAX_SAMPLE = 20_000  # rows of each kind that the model is fitted on
HIDDEN = 16
LEVEL = 0.3  # score at which a document is taken for good
MISSED, MARGIN = 0.002, 0.2  # share of good documents below it, and log-odds to spare
BIN_EDGES = np.linspace(-30, 30, 3001)  # log-odds by which all documents are counted

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_COMMON_MARKS = np.frombuffer(b".,;:'\"()-!?", np.uint8)
_MARKS = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])


def text_features(text: str | None) -> list[float]:
    """The numbers in :data:`FEATURES` for one whole text."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(raw, minlength=256)
    n, size = len(words), len(raw)
    marks = int(counts[_MARKS].sum())
    is_mark = _MARKS[raw]
    distinct: dict[str, int] = {}
    for w in words:
        distinct[w] = distinct.get(w, 0) + 1
    lines = [line for line in text.split("\n") if line]
    return [
        float(np.log1p(n)),
        size / n / 10,
        sum(len(w) > 15 for w in words) / n,
        len(distinct) / n,
        max(distinct.values()) / n,
        1 - len(set(zip(words, words[1:]))) / max(1, n - 1),
        len(set(lines)) / max(1, len(lines)),
        float(counts[65:91].sum()) / size,
        float(counts[48:58].sum()) / size,
        marks / size,
        (marks - int(counts[_COMMON_MARKS].sum())) / size,
        float((is_mark[1:] & is_mark[:-1]).sum()) / size,
        float(counts[9:14].sum() + counts[32]) / size,
        float(counts[33] + counts[46] + counts[63]) / n,
    ]


def with_features(docs: DataFrame) -> DataFrame:
    """doc_id and the feature array of every document."""
    return map_texts(
        docs, ["doc_id", "text"],
        lambda b: {"doc_id": b["doc_id"], "features": [text_features(t) for t in b["text"]]},
        "doc_id bigint, features array<double>",
    )


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good documents in a mixture, from how many of both score in each bin.

    Good documents alone can't be rarer above or below any score than their share
    in the mixture allows, so the least ratio of the two distributions bounds the
    share from above. Each ratio is taken with its sampling error added, so that few
    rows don't make good documents look rare.
    """
    n_good, n_mixed = good.sum(), mixed.sum()
    if n_good < 10 or not n_mixed:
        return 0.5
    above = lambda counts: np.cumsum(counts[::-1])[::-1]
    edges = np.searchsorted(np.cumsum(good), np.linspace(0, 0.9, 37) * n_good, side="right")
    share, good_share = above(mixed)[edges] / n_mixed, above(good)[edges] / n_good
    error = np.sqrt(
        (1 - share) / np.maximum(1, share * n_mixed) + (1 - good_share) / np.maximum(1, good_share * n_good)
    )
    return float(np.clip((share / good_share * (1 + 2 * error)).min(), 0.05, 0.98))


class Network:
    """One hidden layer, its score a probability of being good."""

    def __init__(self, center, scale, w1, b1, w2, b2):
        self.center, self.scale = center, scale
        self.weights = [w1, b1, w2, b2]
        self.shift = 0.0

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights
        hidden = np.tanh(x @ w1 + b1)
        return hidden, hidden @ w2 + b2

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.center) / self.scale, -8, 8)

    def output(self, features: np.ndarray) -> np.ndarray:
        return self._forward(self.scaled(features))[1] - self.shift

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.output(features), -30, 30)))

    def accept_at(self, level: float, good: np.ndarray) -> None:
        """Move the scores so that hardly any good document scores below ``level``, given
        how many of them have their output in each bin."""
        rank = MISSED * (good.sum() - 1)
        around = np.array([np.floor(rank), np.ceil(rank)])  # few rows: between two of them
        outputs = BIN_EDGES[np.searchsorted(np.cumsum(good), around, side="right")]
        lowest = np.interp(rank, around, outputs) if rank % 1 else outputs[0]
        self.shift += lowest - MARGIN - np.log(level / (1 - level))

    def gradient(self, x: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of a loss whose derivative by each row's output is ``slope``."""
        hidden, _ = self._forward(x)
        inner = np.outer(slope, self.weights[2]) * (1 - hidden**2)
        return [x.T @ inner, inner.sum(0), hidden.T @ slope, slope.sum()]


def fit_network(
    good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 1500, seed: int = 7
) -> Network:
    """Minimise the non-negative unbiased risk with logistic loss."""
    rng = np.random.default_rng(seed)
    width = mixed.shape[1]
    net = Network(
        mixed.mean(0), mixed.std(0) + 1e-3,
        rng.normal(0, 0.3, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), 0.0,
    )
    good, mixed = net.scaled(good), net.scaled(mixed)
    first = [np.zeros_like(w) for w in net.weights]
    second = [np.zeros_like(w) for w in net.weights]
    for step in range(1, steps + 1):
        p = good[rng.integers(0, len(good), 512)]
        u = mixed[rng.integers(0, len(mixed), 1024)]
        out_p, out_u = net._forward(p)[1], net._forward(u)[1]
        bad_risk = np.logaddexp(0, out_u).mean() - prior * np.logaddexp(0, out_p).mean()
        up = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        slope_bad_u, slope_bad_p = up(out_u) / len(u), -prior * up(out_p) / len(p)
        if bad_risk >= 0:
            grads = [
                a + b for a, b in zip(
                    net.gradient(u, slope_bad_u),
                    net.gradient(p, slope_bad_p - prior * up(-out_p) / len(p)),
                )
            ]
        else:
            grads = [
                -(a + b) for a, b in zip(
                    net.gradient(u, slope_bad_u), net.gradient(p, slope_bad_p)
                )
            ]
        rate = 0.01 * (1 - step / (steps + 1))
        for i, g in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            move = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
            net.weights[i] = net.weights[i] - rate * (move + 1e-3 * net.weights[i])
    return net


def _half() -> Column:
    return F.pmod(F.hash("doc_id"), F.lit(2))


def _sample(rows: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``limit`` feature rows, those with the lowest hashes of doc_id, and the half
    that each belongs to.

    Hashes are spread evenly, so rows above the level that about ``limit`` rows lie below
    are left out where they are read. Few rows are then sorted, however many there are.
    """
    total, order = rows.count(), F.xxhash64("doc_id")
    enough = 1.1 * limit + 200
    if total > enough:
        rows = rows.where(order < int(2**64 * enough / total) - 2**63)
    picked = rows.orderBy(order, "doc_id").limit(limit).select("features", _half()).collect()
    features = np.array([r[0] for r in picked], float).reshape(-1, len(FEATURES))
    return features, np.array([r[1] for r in picked], int)


def count_outputs(features: DataFrame, net: Network) -> np.ndarray:
    """How many of all rows have their output in each bin of :data:`BIN_EDGES`."""

    @F.pandas_udf("int")
    def bin_of(rows):
        import pandas as pd

        return pd.Series(np.digitize(net.output(np.stack(rows.to_list())), BIN_EDGES[1:-1]))

    counts = np.zeros(len(BIN_EDGES) - 1)
    for place, n in features.groupBy(bin_of("features")).count().collect():
        counts[place] = n
    return counts


def fit_quality(features: DataFrame, good_ids: DataFrame, max_sample: int = MAX_SAMPLE) -> Network | None:
    """Fit on up to ``max_sample`` good documents and as many of all documents.

    The share of good documents and the level that they pass are counted over all rows.
    For the share, two drafts are fitted on one half of the sample each and read on the
    other half of all rows, as documents that a draft has learnt would look rarer.
    Without any good document there is no model.
    """
    all_good = written(
        features.join(good_ids.select("doc_id").distinct(), "doc_id", "left_semi"), "good-features"
    )
    good, good_half = _sample(all_good, max_sample)
    if not len(good):
        return None
    mixed, mixed_half = _sample(features, max_sample)
    priors = []
    for half in (0, 1):
        learnt, unlabelled = good[good_half == half], mixed[mixed_half == half]
        if len(learnt) and len(unlabelled):
            draft = fit_network(learnt, unlabelled, 0.5, steps=500)
            others = [count_outputs(rows.where(_half() != half), draft) for rows in (all_good, features)]
            priors.append(estimate_prior(*others))
    net = fit_network(good, mixed, float(np.mean(priors)) if priors else 0.5)
    net.accept_at(LEVEL, count_outputs(all_good, net))
    return net


def write_features(docs: DataFrame, path: str) -> DataFrame:
    with_features(docs).write.mode("errorifexists").parquet(path)
    return docs.sparkSession.read.parquet(path)


def score_quality(docs: DataFrame, good_ids: DataFrame, features_path: str) -> DataFrame:
    """Score every document of ``docs`` (doc_id, text) for quality, from 0 to 1.

    ``good_ids`` (doc_id) lists documents trusted to be good; labels are not used in
    any other way. The features of all documents are written to ``features_path``,
    so that each text is read once.

    NULL and empty texts have features of zero and get the score the model gives
    those. Without any good document the score is 0.5 for all. Repeated or NULL
    doc_ids keep their rows; other columns are ignored.
    """
    features = write_features(docs, features_path)
    net = fit_quality(features, good_ids)
    if net is None:
        return features.select("doc_id", F.lit(0.5).alias("score"))

    @F.pandas_udf("double")
    def score(rows):
        import pandas as pd

        return pd.Series(net.score(np.stack(rows.to_list())))

    return features.select("doc_id", score("features").alias("score"))


def keep_good(docs: DataFrame, good_ids: DataFrame, least: float, features_path: str) -> DataFrame:
    """``docs`` without those that score below ``least``.

    The written features are scored first. Only texts whose doc_id was rejected there are
    looked at again, where they are read, so no text moves and rows that share a doc_id
    are judged each by its own text. A NULL text is judged like an empty one. Without any
    good document all stay, and an empty table stays empty.
    """
    features = write_features(docs, features_path)
    net = fit_quality(features, good_ids)
    if net is None:
        return docs

    @F.pandas_udf("boolean")
    def rejected(rows):
        import pandas as pd

        return pd.Series(net.score(np.stack(rows.to_list())) < least)

    @F.pandas_udf("boolean")
    def good_enough(texts, doubtful):
        import pandas as pd

        good = np.ones(len(texts), bool)
        if doubtful.any():
            rows = np.array([text_features(t) for t in texts[doubtful]])
            good[doubtful.to_numpy(bool)] = net.score(rows) >= least
        return pd.Series(good)

    joined, doubtful = marked_by_ids(docs, features.where(rejected("features")).select("doc_id"))
    text = F.when(doubtful, F.col("text"))
    return joined.where(good_enough(text, doubtful)).select(*[f"`{c}`" for c in docs.columns])


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text falls into a fold."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))

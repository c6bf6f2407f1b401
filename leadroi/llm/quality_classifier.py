"""Quality classifier trained without labels.

Simple heuristics vote on every document: good, poor, or no opinion.  They overlap and
disagree; expectation-maximisation over the counts of all vote patterns estimates how far
each can be trusted.  The posteriors that follow are the training labels of a linear scorer
over hashed word features, which judges documents on more than the heuristics see.

Votes are counted over all documents.  Only the scorer's fit uses a sample, of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadroi.llm.quality_rules import STOP_WORDS

#: Hashed word features; the text statistics follow them.
BUCKETS = 4096
#: Documents that the scorer is fitted on, at most.
SAMPLE_DOCS = 6_000
SYMBOLS = b"#*$%&|<>!"
CAPITALS, SMALL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
#: Shares, but for stop_words: how many different ones there are, by the square root of the words (up to 400);
#: never a low value in texts of under 20 words, which may well have none.
STATISTICS = ("symbols", "capitals", "stop_words", "repeats", "distinct", "repeated_lines")
#: Heuristics: the ranges of a statistic in which one votes poor (0) or good (1); it abstains elsewhere.
HEURISTICS = {
    "symbols": ((0.2, 1.0, 0),),
    "capitals": ((0.5, 1.0, 0),),
    "stop_words": ((0.0, 0.25, 0), (0.6, 1.0, 1)),
    "repeats": ((0.2, 1.0, 0),),
    "distinct": ((0.0, 0.15, 0),),
    "repeated_lines": ((0.4, 1.0, 0),),
}
ABSTAIN = 2
STOPS = sorted({w.encode() for line in STOP_WORDS for w in line.split()})


class Buckets(dict):
    """Feature of each word.

    Stop words have the first features for themselves; other short words are hashed as they
    are, longer ones by their shape.
    """

    SHAPE = bytes.maketrans(CAPITALS + SMALL + b"0123456789", b"X" * 26 + b"x" * 26 + b"9" * 10)

    def __missing__(self, word: bytes) -> int:
        shape = word.translate(self.SHAPE, bytes(range(128, 256)))
        hashed = crc32(word.lower() if len(word) <= 4 else shape[:2] + shape[-3:]) % (BUCKETS - len(STOPS))
        bucket = STOPS.index(word.lower()) if word.lower() in STOPS else len(STOPS) + hashed
        if len(self) >= 1_000_000:
            self.clear()
        self[word] = bucket
        return bucket


class Reader:
    """Turns texts into feature vectors and votes."""

    def __init__(self) -> None:
        self.buckets = Buckets()

    def features(self, text: str | None) -> np.ndarray:
        """Shares of the hashed words, then the statistics; a text without words gives zeros."""
        raw = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        words = raw.split()
        out = np.zeros(BUCKETS + len(STATISTICS), "f4")
        if not words:
            return out
        n = len(words)
        ids = np.fromiter(map(self.buckets.__getitem__, words), "i4", n)
        counts = np.bincount(ids, minlength=BUCKETS)
        lines = [x for x in raw.split(b"\n") if x.strip()]
        capitals, small = (len(raw) - len(raw.translate(None, x)) for x in (CAPITALS, SMALL))
        out[:BUCKETS] = counts / n
        out[BUCKETS:] = (
            min(1.0, (len(raw) - len(raw.translate(None, SYMBOLS))) / n),
            capitals / max(1, capitals + small),
            min(1.0, max(np.count_nonzero(counts[: len(STOPS)]) / min(n, 400) ** 0.5, 0.4 if n < 20 else 0)),
            (ids[1:] == ids[:-1]).mean() if n > 1 else 0,
            min(1.0, len(set(words)) / min(n, 1000)),
            1 - len(set(lines)) / len(lines),
        )
        return out

    @staticmethod
    def votes(features: np.ndarray) -> int:
        """The votes of all heuristics as one number in base 3."""
        pattern = 0
        for x, ranges in zip(features[BUCKETS:], HEURISTICS.values()):
            pattern = 3 * pattern + next((vote for low, high, vote in ranges if low <= x <= high), ABSTAIN)
        return pattern


def pattern_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that documents with a vote pattern are good, by expectation-maximisation.

    Each heuristic has one accuracy, the chance that a vote it casts is right; abstaining says
    nothing.  It starts from the majority of votes, and heuristics stay better than chance.
    """
    votes = patterns[:, None] // 3 ** np.arange(len(HEURISTICS))[::-1] % 3
    for_good, for_poor = (votes == 1).astype(float), (votes == 0).astype(float)
    good = (1 + for_good.sum(1)) / (2 + for_good.sum(1) + for_poor.sum(1))
    cast = np.maximum(counts @ (for_good + for_poor), 1)
    for _ in range(rounds):
        right = counts @ (for_good * good[:, None] + for_poor * (1 - good)[:, None])
        trust = np.clip(right / cast, 0.7, 0.99)
        prior = np.clip(counts @ good / counts.sum(), 0.05, 0.95)
        odds = np.log(prior / (1 - prior)) + (for_good - for_poor) @ np.log(trust / (1 - trust))
        new = 1 / (1 + np.exp(-odds))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


@dataclass(frozen=True)
class Scorer:
    """Linear scorer over hashed features; a document is good from a probability of a half."""

    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -50, 50)))


class Sample:
    """Feature vectors as rows of a matrix that keeps only the filled cells."""

    def __init__(self, used: list[np.ndarray], shares: list[np.ndarray]):
        self.rows = np.repeat(np.arange(len(used), dtype="i4"), [len(x) for x in used])
        self.columns = np.concatenate(used).astype("i4")
        self.values = np.concatenate(shares).astype("f4")
        self.count, self.width = len(used), BUCKETS + len(STATISTICS)

    def by_column(self, cells: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, cells, self.width)

    def by_row(self, cells: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, cells, self.count)


def fit_scorer(sample: Sample, good: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> Scorer:
    """Logistic regression on probabilities as labels, both classes weighted alike, by gradient steps with momentum."""
    scale = np.sqrt(sample.by_column(sample.values**2) / sample.count) + 1e-3
    scale[BUCKETS:] /= 8  # few and telling: they may weigh more than any single word
    x = sample.values / scale[sample.columns].astype("f4")
    weight = np.where(good > 0.5, 0.5 / max(1e-9, (good > 0.5).mean()), 0.5 / max(1e-9, (good <= 0.5).mean())) / len(good)
    w, b, speed, speed_b = np.zeros(sample.width), 0.0, 0.0, 0.0
    rate = 2.0 / max(1.0, float((x**2).sum() / sample.count))
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.clip(sample.by_row(x * w.astype("f4")[sample.columns]) + b, -50, 50))) - good) * weight
        speed = 0.9 * speed + sample.by_column(x * error.astype("f4")[sample.rows]) + penalty * w
        speed_b = 0.9 * speed_b + error.sum()
        w, b = w - rate * speed, b - rate * speed_b
    return Scorer((w / scale).astype("f4"), float(b))


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Scorer:
    """Fit a scorer on the texts of a corpus; only vote counts and the sample's features reach the driver.

    Each row is drawn for the sample by itself, so that of equal rows only a share is taken too.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader()
        for batch in batches:
            rows = []
            for text, chosen in zip(batch["text"].array, batch["chosen"].array):
                features = reader.features(text)
                used = np.flatnonzero(features) if chosen else ()
                rows.append((Reader.votes(features), used, features[used] if chosen else ()))
            yield pd.DataFrame(rows, columns=["votes", "used", "shares"])

    total = docs.count()
    chosen = F.rand(7) < min(1.0, 0.9 * sample_docs / max(1, total))
    read_docs = docs.select("text", chosen.alias("chosen")).mapInPandas(read, "votes int, used array<int>, shares array<float>")
    drawn = F.collect_list(F.when(F.size("used") > 0, F.struct("used", "shares")))
    # Sorted, the same sample gives the same fit, whichever task ends first.
    counted = read_docs.groupBy("votes").agg(F.count("*").alias("rows"), F.array_sort(drawn).alias("sample")).orderBy("votes")
    counted = counted.select("votes", "rows", "sample.used", "sample.shares").toPandas()
    if not counted["used"].map(len).sum():
        return Scorer(np.zeros(BUCKETS + len(STATISTICS), "f4"), 0.0)
    posterior = pattern_posteriors(counted["votes"].to_numpy(), counted["rows"].to_numpy(float))
    sample = Sample([x for rows in counted["used"] for x in rows], [x for rows in counted["shares"] for x in rows])
    return fit_scorer(sample, np.repeat(posterior, counted["used"].map(len)))


def with_quality(docs: DataFrame, scorer: Scorer, name: str = "quality_score", text: str = "text") -> DataFrame:
    """Add each document's probability of being good."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader()
        for batch in batches:
            yield pd.Series([float(scorer.score(reader.features(x))) for x in batch.array], dtype="float64")

    return docs.withColumn(name, score(F.col(f"`{text}`")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that a scorer trained on them takes for good, with their own columns only."""
    scored = with_quality(docs, train(docs), "__quality")
    return scored.filter("__quality >= 0.5").drop("__quality")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of each document, by a scorer trained on the documents themselves."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_quality(docs, train(docs)).select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))

"""Document quality without hand labels: a weak-label model and a linear scorer.

1. Simple heuristics each vote on every document: good, bad or no opinion.
2. Expectation-maximisation finds how reliable each heuristic is from how their
   votes coincide, and from that how likely each combination of votes means a
   good document.  Only the counts of vote combinations reach the driver.
3. Those posterior labels train a logistic scorer on hashed character shapes,
   which then scores every whole document.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legstats.llm.tables import stored

#: Documents that train the scorer, about: they are drawn by a hash of their id and text.
TRAINING_DOCS = 8_000
#: Hashed features of the scorer.
FEATURES = 512
#: Documents scored lower than this are rejected.
THRESHOLD = 0.5

#: The shape of a character; other characters are symbols.
_UPPER, _LOWER, _DIGIT, _SPACE, _LINE, _STOP, _CALL, _MARK, _SYMBOL = range(1, 10)
_shapes: list[np.ndarray] = []
_COMBINING = "[" + "".join(chr(point) for point in range(0x300, 0x1E000) if unicodedata.category(chr(point))[0] == "M") + "]"

#: What is measured of every document, in this order.
FIGURES = (
    "symbols per word",
    "share of capitals",
    "exclamations per word",
    "repeated word pairs",
    "words equal to the last",
    "plain words",
    "stops per word",
    "share without spaces",
)
#: Stops of all scripts: Latin, Greek, Armenian, Arabic, Indic, Tibetan, Myanmar, Ethiopic, Khmer, Chinese and Japanese.
_STOPS = ".,;:։՝،؛۔।॥་།၊။፡።፣፤፥፦។៕៖、。，．；：｡､…"
_CALLS = "!?¡¿！？؟՜՞፧"
_MARKS = "'\"()-–—’‘“”«»„‚‹›「」『』（）《》〈〉【】〔〕・ー〜"
#: A word of letters and their combining marks, with or without a stop after it.  Marks are what ``\w`` leaves out
#: besides punctuation in Indic and other scripts; joiners stand between letters.
_PLAIN = re.compile(rf"[^\W\d_](?:[^\W\d_]|{_COMBINING}|[\u200c\u200d])*[{re.escape(_STOPS)}]?")
#: Scripts that put no spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
_UNSPACED = re.compile(
    "[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
)
#: Characters that count as a word there, about.
_WORD_LENGTH = 4


def _shape_table() -> np.ndarray:
    """The shape of every code point."""
    if not _shapes:
        table = np.full(0x110000, _SYMBOL, np.uint8)
        by_category = {"Lu": _UPPER, "Lt": _UPPER, "L": _LOWER, "M": _LOWER, "N": _DIGIT, "Z": _SPACE, "C": _SPACE}
        for point in range(0x110000):
            category = unicodedata.category(chr(point))
            table[point] = by_category.get(category, by_category.get(category[0], _SYMBOL))
        for characters, shape in (("\n\r", _LINE), (_STOPS, _STOP), (_CALLS, _CALL), (_MARKS, _MARK)):
            table[[ord(c) for c in characters]] = shape
        _shapes.append(table)
    return _shapes[0]


def measured(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The heuristics' figures for a text, and its hashed features.

    The features are the shares of hashed runs of four character shapes, so the
    scorer learns the form of a text and not its words, and one feature for each
    tenth that a figure reaches.
    """
    text = text or ""
    shapes = _shape_table()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    tally = np.bincount(shapes, minlength=10)
    words = text.split()
    letters = tally[_UPPER] + tally[_LOWER]
    unspaced = 0 if text.isascii() else len(_UNSPACED.findall(text))
    count = max(1, len(words), unspaced / _WORD_LENGTH)
    # Thai and Lao end phrases with a space.
    stops = tally[_STOP] + (len(words) - 1 if 2 * unspaced > letters else 0)
    pairs = set(zip(words, words[1:], strict=False))
    figures = np.array(
        [
            tally[_SYMBOL] / count,
            tally[_UPPER] / max(1, letters),
            tally[_CALL] / count,
            1 - len(pairs) / max(1, len(words) - 1) if len(words) > 1 else 0,
            sum(map(str.__eq__, words, words[1:])) / count,
            sum(map(bool, map(_PLAIN.fullmatch, words))) / max(1, len(words)),
            stops / count,
            min(1, unspaced / max(1, letters)),
        ]
    )
    features = np.zeros(FEATURES, np.float32)
    if len(shapes) > 3:
        wide = shapes.astype(np.uint32)
        runs = wide[:-3] | wide[1:-2] << 4 | wide[2:-1] << 8 | wide[3:] << 12
        hashed = (runs * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
        features += np.bincount(hashed, minlength=FEATURES) / len(runs)
    for name, figure in zip(FIGURES, figures, strict=True):
        for tenth in range(1, min(10, int(figure * 10)) + 1):
            features[zlib.crc32(f"{name} {tenth}".encode()) % FEATURES] += 0.1
    return figures, features


def voted(text: str, figures: np.ndarray) -> list[int]:
    """Each heuristic's vote: 1 good, -1 bad, 0 no opinion.

    Where most letters are of scripts without spaces, there are no words to judge.
    """
    symbols, capitals, calls, pairs, same, plain, stops, unspaced = figures.tolist()
    spaced = unspaced < 0.5
    return [
        -int(symbols > 0.3),
        -int(capitals > 0.4 and len(text) > 20),
        -int(calls > 0.2 and len(text) > 20),
        -int(pairs > 0.4),
        -int(same > 0.3),
        int(spaced) * (int(plain > 0.9 and pairs < 0.3) - int(plain < 0.7)),
        int(0.02 < stops < 0.6 and pairs < 0.3) - int(stops < 0.005 and len(text) > 300),
        -int(not text),
    ]


def posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely each combination of votes (rows of -1, 0 and 1) means "good".

    A heuristic that has an opinion is right with a chance of its own.  Those
    accuracies and the posteriors are re-estimated in turn, from a start at which
    all heuristics are right in four of five cases.
    """
    accuracy = np.full(votes.shape[1], 0.8)
    for _ in range(rounds):
        good = 1 / (1 + np.exp(-votes @ np.log(accuracy / (1 - accuracy))))
        right = counts @ (np.where(votes > 0, good[:, None], 0) + np.where(votes < 0, 1 - good[:, None], 0))
        # As if each had been right in eight of ten cases before.
        accuracy = np.clip((right + 8) / (counts @ np.abs(votes) + 10), 0.55, 0.99)
    return good


def fitted(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer (the last is its constant) for labels between
    0 and 1, by Newton steps."""
    inputs = np.column_stack([features, np.ones(len(features))]).astype(float)
    weights = np.zeros(inputs.shape[1])
    for _ in range(12):
        score = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (score - labels) / len(labels) + penalty * weights
        curve = (inputs.T * (score * (1 - score) / len(labels))) @ inputs + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _votes(docs: DataFrame) -> DataFrame:
    """``(doc_id, votes)`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = []
            for text in batch.column(1):
                text = (text.as_py() or "").strip()
                votes.append(voted(text, measured(text)[0]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes, pa.list_(pa.int32()))], ["doc_id", "votes"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, votes array<int>")


def trained(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> np.ndarray | None:
    """The scorer's weights, learnt from ``docs``; None if there are none.

    The votes of all documents are counted.  The scorer is then fitted to about
    ``training_docs`` of them, a bound that does not grow with the corpus.
    """
    votes = stored(_votes(docs), "quality_votes")
    counted = votes.groupBy("votes").count().orderBy("votes").collect()  # bounded by the number of heuristics
    if not counted:
        return None
    counts = np.array([row["count"] for row in counted], float)
    good = posteriors(np.array([row["votes"] for row in counted]), counts)
    labels = {tuple(row["votes"]): p for row, p in zip(counted, good, strict=True)}
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < int(min(1, training_docs / counts.sum()) * (1 << 30))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0):
                text = (text.as_py() or "").strip()
                figures, features = measured(text)
                rows.append((labels[tuple(voted(text, figures))], features.tobytes()))
            if rows:
                good, features = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(good, pa.float64()), pa.array(features, pa.binary())], ["good", "features"])

    drawn_docs = docs.where(drawn & F.col("text").isNotNull()).select("text")
    # Copies of a row are drawn together, so their number needs a limit of its own.
    sample = stored(drawn_docs.mapInArrow(run, "good double, features binary"), "quality_sample").limit(2 * training_docs).collect()
    if not sample:
        return None
    return fitted(np.stack([np.frombuffer(row["features"], np.float32) for row in sample]), np.array([row["good"] for row in sample]))


def _scored(docs: DataFrame) -> Column:
    """The chance that a document of ``docs`` is good, as a column of its text."""
    weights = trained(docs)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores = []
        for text in texts:
            text = (text or "").strip()
            known = text and weights is not None
            odds = measured(text)[1] @ weights[:-1] + weights[-1] if known else -np.inf
            scores.append(1 / (1 + np.exp(-np.clip(odds, -30, 30))) if known else 0.0)
        return pd.Series(scores, dtype=float)

    return score(F.col("text"))


def document_quality(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, quality, kept)`` for every row of ``docs``.

    ``quality`` is the scorer's chance that a document is good, and documents
    from ``threshold`` on are kept.  A null, empty or blank text has quality 0.
    An empty table gives an empty result; other columns are ignored.
    """
    scored = docs.select("doc_id", _scored(docs).alias("quality"))
    return scored.withColumn("kept", F.col("quality") >= threshold)


def drop_poor(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that the scorer rejects."""
    return docs.where(_scored(docs) >= threshold)

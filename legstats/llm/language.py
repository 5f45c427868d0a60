"""Language identification by rank-order n-gram profiles.

A profile is a language's most frequent letter n-grams in order.  A document is
given the language whose profile its own n-grams are least out of place in.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: N-grams in a profile, of languages and of documents.
PROFILE = 300
#: Characters whose n-grams are counted at once.
AT_ONCE = 1 << 20
#: The language of texts without any letter.
UNDETERMINED = "und"

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """For every code point: itself if it is a letter, else 1."""
    if not _letters:
        points = range(0x110000)
        _letters.append(np.fromiter((p if chr(p).isalpha() else 1 for p in points), np.uint64, len(points)))
    return _letters[0]


def _letters_of(text: str) -> np.ndarray:
    """The letters of ``text``, with one 1 for each run of other characters."""
    points = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "replace"), np.uint32)
    letters = _letter_table()[points]
    return letters[np.concatenate(([True], (letters[1:] > 1) | (letters[:-1] > 1)))]


def counted(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different ``values`` in order, with the sums of their ``counts``."""
    order = np.argsort(values)
    values = values[order]
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1])))
    return values[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The 1- to 3-grams of the letters of ``text`` and how often each occurs.

    An n-gram is a number with 21 bits a letter; a letter of 1 is a word's edge.
    """
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    text = text or ""
    for at in range(0, len(text), AT_ONCE):
        letters = _letters_of(text[at : at + AT_ONCE])
        if len(letters) > 2:
            two = letters[:-1] | letters[1:] << np.uint64(21)
            three = two[:-1] | letters[2:] << np.uint64(42)
            found.append(np.unique(np.concatenate((letters[letters > 1], two, three)), return_counts=True))
    return found[-1] if len(found) < 3 else counted(*map(np.concatenate, zip(*found, strict=True)))


def most_frequent(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``PROFILE`` most frequent n-grams in order; ties by the n-gram."""
    if len(values) > PROFILE:
        least = np.partition(counts, len(counts) - PROFILE)[len(counts) - PROFILE]
        values, counts = values[counts >= least], counts[counts >= least]
    return values[np.lexsort((values, -counts))[:PROFILE]]


def language_profiles(examples: DataFrame) -> dict[str, np.ndarray]:
    """Profiles from all ``examples`` (``text``, ``lang``); rows without a
    language take no part.  Only the profiles come to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in range(0, batch.num_rows, 500):
                part = batch.slice(texts, 500)
                grams = defaultdict(list)
                for text, lang in zip(part.column(0), part.column(1).to_pylist(), strict=True):
                    grams[lang].append(ngrams(text.as_py()))
                for lang, own in grams.items():
                    values, counts = counted(*map(np.concatenate, zip(*own, strict=True)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(counts)],
                        ["lang", "gram", "n"],
                    )

    totals = (
        examples.where(F.col("lang").isNotNull())
        .select("text", "lang")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    best = F.slice(F.sort_array(F.collect_list(F.struct("rarity", "gram"))), 1, PROFILE)
    ranked = totals.select("lang", "gram", (-F.col("n")).alias("rarity"), F.pmod(F.col("gram"), F.lit(64)).alias("part"))
    parts = ranked.groupBy("lang", "part").agg(best.alias("top")).select("lang", F.inline("top"))
    rows = parts.groupBy("lang").agg(best.getField("gram").alias("grams")).orderBy("lang").collect()
    return {row["lang"]: np.array(row["grams"], np.int64).view(np.uint64) for row in rows}


class Profiles:
    """Looks up out-of-place distances to all languages at once."""

    def __init__(self, profiles: dict[str, np.ndarray]) -> None:
        self.langs = list(profiles)
        self.grams = np.unique(np.concatenate(list(profiles.values()) or [np.zeros(0, np.uint64)]))
        #: Rank of each n-gram in each language; PROFILE where it is missing.
        self.ranks = np.full((len(self.langs), len(self.grams) + 1), -1)
        for row, own in zip(self.ranks, profiles.values(), strict=True):
            row[np.searchsorted(self.grams, own)] = np.arange(len(own))

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language and 1 minus its share of the largest distance possible;
        ties go to the first language in alphabetical order."""
        own = most_frequent(*ngrams(text))
        if not len(own) or not self.langs:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        ranks = self.ranks[:, at]
        distance = np.where(ranks < 0, PROFILE, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(distance.argmin())
        return self.langs[best], 1.0 - float(distance[best]) / (PROFILE * len(own))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart from learning: a quarter, by its id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def identified_languages(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every row of ``docs``.

    Profiles are learnt from the texts and languages of the rows that are not
    held out.  ``lang_pred`` is ``und`` with score 0 if the text is null or has
    no letter, or if there is nothing to learn from.  Other columns are ignored.
    """
    profiles = docs.sparkSession.sparkContext.broadcast(language_profiles(docs.where(~held_out(F.col("doc_id")))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        closest = Profiles(profiles.value).closest
        for batch in batches:
            found = [closest(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([lang for lang, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")

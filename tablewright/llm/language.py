"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists its ``size`` most frequent n-grams of one to three
characters, in order, counted over every labelled training text.  A document
gets the language whose profile is nearest by out-of-place distance: for each
of the document's own most frequent n-grams, how many places apart it stands
in the two lists, or ``size`` places where the profile lacks it.

N-grams are three 21-bit code points packed in one integer, so counting is
exact for every script and runs vectorised over whole texts.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import whole_columns
from ..sources.tables import table
from .words import row_slices

UNKNOWN = "und"
#: Most n-grams that are counted at once; longer texts are counted in parts.
PART = 1 << 20

_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Which code points are letters, made once for each worker."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1))
    return _LETTERS[0]


def _code_points(text: str) -> np.ndarray:
    """The lower-cased letters of a text, with one 0 around and between words."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    points = np.where(_letters()[points], points, 0)
    keep = points != 0
    keep[1:] |= points[:-1] != 0
    return points[keep] if keep[0] else np.concatenate(([0], points[keep]))


def _count(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of one to three characters with their counts, in n-gram order.
    None is a lone word edge or spans two words."""
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, max(len(points) - 2, 1), PART):
        p = points[start : start + PART + 2]
        two = (p[:-1] << 21) | p[1:]
        three = (two[:-1] << 21) | p[2:]
        head = p[:PART] if start + PART + 2 < len(points) else p
        part = np.concatenate((head[head != 0], two[:PART] if head is not p else two, three[p[1:-1] != 0]))
        g, c = np.unique(part, return_counts=True)
        if len(grams):
            both, where = np.unique(np.concatenate((grams, g)), return_inverse=True)
            grams, counts = both, np.bincount(where, np.concatenate((counts, c))).astype(np.int64)
        else:
            grams, counts = g, c
    return grams, counts


def language_profiles(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", size: int = 300
) -> dict[str, list[int]]:
    """The profile of every language: its most frequent n-grams, in order,
    ties to the smaller n-gram.

    Counts cover all rows with a text and a label; each task sends one row for
    each n-gram and language that it has seen.  The result has ``size``
    numbers for each distinct label, whatever the number of texts.
    """

    def run(batches):
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for b in row_slices(batches, 200):
            texts: dict[str, list[str]] = {}
            for t, name in zip(b["text"].to_pylist(), b["lang"].to_pylist(), strict=True):
                texts.setdefault(name, []).append(t)
            for name, parts in texts.items():
                g, c = _count(_code_points(" ".join(parts)))
                if name in seen:
                    both, where = np.unique(np.concatenate((seen[name][0], g)), return_inverse=True)
                    g, c = both, np.bincount(where, np.concatenate((seen[name][1], c))).astype(np.int64)
                seen[name] = (g, c)
        for name, (g, c) in seen.items():
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(g), "gram": g, "n": c})

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter("text IS NOT NULL AND lang IS NOT NULL")
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (
        labelled.mapInArrow(run, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(best))
        .filter(F.col("place") <= size)
        .orderBy("lang", "place")
        .collect()
    )
    profiles: dict[str, list[int]] = {}
    for r in rows:
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


def labelled_letters(docs: DataFrame, *, text: str = "text", lang: str = "lang") -> list[int]:
    """The code points of all letters that occur in a labelled text."""

    def run(batches):
        seen = np.zeros(sys.maxunicode + 1, bool)
        for b in row_slices(batches, 200):
            for t in b["text"].to_pylist():
                seen[_code_points(t)] = True
        seen[0] = False
        yield pa.RecordBatch.from_pydict({"letter": np.flatnonzero(seen)})

    labelled = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"))
    return [r["letter"] for r in labelled.mapInArrow(run, "letter bigint").distinct().collect()]


class RankOrderModel:
    """Profiles laid out for lookups: a row for each n-gram that any of them
    holds, a column for each language, and places as values.  With
    ``letters``, a text has no language if most of its letters are others."""

    def __init__(self, profiles: dict[str, list[int]], size: int = 300, letters: list[int] | None = None):
        self.size = size
        self.known = None
        if letters is not None:
            self.known = np.zeros(sys.maxunicode + 1, bool)
            self.known[letters] = True
        self.langs = sorted(profiles)
        self.grams = np.unique(np.concatenate([np.empty(0, np.int64), *(np.array(p, np.int64) for p in profiles.values())]))
        self.places = np.full((len(self.grams), len(self.langs)), -1, np.int64)
        for k, name in enumerate(self.langs):
            self.places[np.searchsorted(self.grams, profiles[name]), k] = np.arange(len(profiles[name]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, ties to the first by name, and how near it
        is: 1 for the same order of n-grams, 0 for no common one."""
        points = _code_points(text or "")
        if not self.langs or not points.any():
            return UNKNOWN, 0.0
        if self.known is not None and 2 * np.count_nonzero(self.known[points]) < np.count_nonzero(points):
            return UNKNOWN, 0.0
        grams, counts = _count(points)
        top = grams[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        places = np.where((self.grams[at] == top)[:, None], self.places[at], -1)
        apart = np.where(places < 0, self.size, np.abs(places - np.arange(len(top))[:, None])).sum(axis=0)
        k = int(apart.argmin())
        return self.langs[k], 1.0 - float(apart[k]) / (self.size * len(top))


def identify_language(
    docs: DataFrame, profiles: dict[str, list[int]], carry: list[str], *, text: str = "text", letters: list[int] | None = None
) -> DataFrame:
    """One row for each document: ``doc``, a struct of its ``carry`` columns,
    ``lang_pred`` and ``score`` (see ``RankOrderModel.predict``).

    A text that is NULL or has no letters is ``und`` with score 0, and so is
    every text if nothing was learned, and with ``letters`` every text of
    which most letters are others.  Only the text decides; other columns may
    have any names and values.
    """
    shared = docs.sparkSession.sparkContext.broadcast(RankOrderModel(profiles, letters=letters))
    rows = docs.select(F.struct(*whole_columns(carry)).alias("doc"), F.col(text).alias("text"))

    def run(batches):
        for b in row_slices(batches):
            got = [shared.value.predict(t) for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b["doc"], pa.array([g[0] for g in got], pa.string()), pa.array([g[1] for g in got], pa.float64())],
                ["doc", "lang_pred", "score"],
            )

    schema = rows.select("doc", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fixed quarter of the documents that the profiles never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents in which a language is found, columns unchanged.  The
    profiles come from those with a label.  None is found if most letters of a
    text occur in no labelled one, as in scripts that were not learned.  The
    score does not decide: short texts in scripts of thousands of characters
    share few n-grams with any profile.  Without labels nothing can be learned,
    and all documents stay."""
    profiles = language_profiles(docs)
    if not profiles:
        return docs
    known = identify_language(docs, profiles, docs.columns, letters=labelled_letters(docs))
    return known.filter(F.col("lang_pred") != UNKNOWN).select("doc.*")


def document_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, with held-out documents marked so that
    accuracy can be measured on them."""
    docs = table(spark, tables_dir, "documents")
    profiles = language_profiles(docs.filter(F.col("doc_id").isNotNull() & ~held_out()))
    return identify_language(docs, profiles, ["doc_id"]).select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), "lang_pred", "score"
    )

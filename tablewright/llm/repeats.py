"""Substring de-duplication: remove passages that occur earlier in the corpus.

A passage is a window of consecutive words.  Every window must meet its equals
without each travelling alone, so windows go by their minimiser, the smallest
hash of a few consecutive words inside.  Neighbouring windows mostly share it
and travel as one packed string, a super-k-mer, to the minimiser's bucket.
There the windows are cut out again and sorted, and all but the earliest of
equals are repeats.

A task first compares the windows it holds.  Repeats found there are settled,
and only the earliest occurrence travels, so a passage that a large part of
all documents share reaches its bucket once from each slice of text, not once
from each document.

Windows across the edge of such a passage differ in every document, so they all
travel.  Runs of words that would alone fill a bucket are therefore no
minimisers: those windows go by words outside the passage, and windows of
nothing but common runs by a hash of the whole window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import whole_columns
from ..sources.tables import table
from .words import row_slices, window_hashes, word_hashes

#: Words of the minimiser.
MINIMISER = 5
#: Text that a task compares at once, and text whose windows share a bucket.
SLICE_BYTES = 6 << 20
BUCKET_BYTES = 2 << 20

#: How often a run that fills a bucket is expected in the sample that finds it.
SAMPLED = 32
NO_MINIMISER = np.uint64(2**64 - 1)

#: Where a run of windows starts: document, hash of its text, first word, and
#: how many words (packed strings) or windows (repeats) follow.
PLACE = np.dtype([("doc", "<i8"), ("text", "<i8"), ("start", "<i4"), ("n", "<i4")])
NO_ID = -(2**63)


def _runs(inside: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of equal ``value`` where ``inside`` holds."""
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    cut = np.flatnonzero((inside[1:] != inside[:-1]) | (value[1:] != value[:-1])) + 1
    starts, ends = np.concatenate(([0], cut)), np.concatenate((cut, [len(inside)]))
    return starts[inside[starts]], ends[inside[starts]]


def _sliding_min(x: np.ndarray, length: int) -> np.ndarray:
    size = 1
    while size * 2 <= length:
        x, size = np.minimum(x[:-size], x[size:]), size * 2
    return np.minimum(x[: len(x) - (length - size)], x[length - size :])


class Passages:
    """Windows of several word sequences, which come in the order that decides
    which of equal windows is the earliest."""

    def __init__(self, joined: list[bytes], window: int):
        self.buffer = b" ".join(x for x in joined if x)
        self.words, self.offsets = word_hashes(self.buffer)
        self.counts = np.array([x.count(b" ") + 1 if x else 0 for x in joined], np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        self.owner = np.repeat(np.arange(len(joined)), self.counts)[: max(len(self.words) - window + 1, 0)]
        self.inside = np.arange(len(self.owner)) + window <= (self.first + self.counts)[self.owner]
        self.window = window

    def earliest(self) -> np.ndarray:
        """For each window the position of the earliest one equal to it."""
        one, two = (window_hashes(self.words, self.window, seed) for seed in (11, 12))
        at = np.flatnonzero(self.inside)
        order = at[np.argsort(one[at], kind="stable")]
        new = np.ones(len(order), bool)
        new[1:] = (one[order[1:]] != one[order[:-1]]) | (two[order[1:]] != two[order[:-1]])
        out = np.arange(len(self.owner))
        if len(order):
            out[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        return out

    def packed(self, start: int, end: int) -> bytes:
        """The words of the windows from ``start`` up to ``end``."""
        last = end + self.window - 1
        return self.buffer[self.offsets[start] : self.offsets[last] - 1 if last < len(self.offsets) else None]


def _places(passages: Passages, key: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Runs of windows as places of their documents."""
    owner = passages.owner[starts]
    out = np.empty(len(starts), PLACE)
    out["doc"], out["text"] = key["doc"][owner], key["text"][owner]
    out["start"], out["n"] = key["start"][owner] + starts - passages.first[owner], counts
    return out


def common_runs(texts: DataFrame, window: int) -> np.ndarray:
    """Hashes of the runs of ``MINIMISER`` words that are so common that the
    windows around them would fill a bucket, in order; estimated on a sample.
    They only decide how windows are spread, not which ones are equal."""
    fill = max(1, BUCKET_BYTES // (8 * window))

    def run(batches):
        for b in row_slices(batches, 200):
            words, _ = word_hashes(b" ".join(w for t in b["text"].to_pylist() for w in t.split()))
            runs, n = np.unique(window_hashes(words, MINIMISER, 13), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(n.astype(np.int64))], ["run", "n"])

    counts = texts.select("text").sample(min(1.0, SAMPLED / fill), 1).mapInArrow(run, "run bigint, n bigint")
    common = counts.groupBy("run").agg(F.sum("n").alias("n")).filter(F.col("n") >= min(fill, SAMPLED // 2)).select("run")
    return np.sort(np.array([r["run"] for r in common.collect()], np.int64).view(np.uint64))


def minimisers(words: np.ndarray, window: int, common: np.ndarray) -> np.ndarray:
    """What each window goes by: its smallest run that is not common, or else
    the window itself."""
    runs = window_hashes(words, MINIMISER, 13)
    if len(common):
        runs[common[np.minimum(np.searchsorted(common, runs), len(common) - 1)] == runs] = NO_MINIMISER
    small = _sliding_min(runs, window - MINIMISER + 1)
    none = small == NO_MINIMISER
    if none.any():
        small[none] = window_hashes(words, window, 11)[none]
    return small


def pack_slice(docs: dict[tuple[int, int], bytes], window: int, buckets: int, common: np.ndarray) -> Iterator[dict]:
    """Rows for the buckets of the windows of some documents, keyed by id and
    text hash.  The first row also carries the repeats settled here."""
    keys = sorted(docs)
    key = np.array([(d, t, 0, 0) for d, t in keys], PLACE)
    p = Passages([docs[k] for k in keys], window)
    repeat = p.inside & (p.earliest() != np.arange(len(p.owner)))
    s, e = _runs(repeat, p.owner)
    known = _places(p, key, s, e - s).tobytes()

    small = minimisers(p.words, window, common) if len(p.owner) else np.empty(0, np.uint64)
    s, e = _runs(p.inside & ~repeat, small)
    cross = p.owner[s] != p.owner[e - 1] if len(s) else np.empty(0, bool)
    if cross.any():  # equal minimisers on both sides of a document's end
        s, e = _runs(p.inside & ~repeat, small ^ (p.owner.astype(np.uint64) << np.uint64(1)))
    bucket = (small[s] % np.uint64(buckets)).astype(np.int64)
    places = _places(p, key, s, e - s + window - 1)
    order = np.argsort(bucket, kind="stable")
    zip_ = zstandard.ZstdCompressor(level=3)
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(part):
            strings = b"\n".join([p.packed(a, b) for a, b in zip(s[part].tolist(), e[part].tolist(), strict=True)])
            yield {"bucket": int(bucket[part[0]]), "places": zip_.compress(places[part].tobytes()), "strings": zip_.compress(strings), "known": known}
            known = b""


def bucket_repeats(places: np.ndarray, strings: list[bytes], window: int) -> np.ndarray:
    """The windows of a bucket that have an earlier equal, as places."""
    order = np.lexsort((places["start"], places["text"], places["doc"]))
    key = places[order]
    p = Passages([strings[k] for k in order], window)
    first = p.earliest()
    at = np.flatnonzero(p.inside & (first != np.arange(len(p.owner))))
    # The same place of a row that occurs twice in the input is not earlier.
    here, there = (_places(p, key, x, np.zeros(len(x))) for x in (at, first[at]))
    repeat = np.zeros(len(p.owner), bool)
    repeat[at[here != there]] = True
    s, e = _runs(repeat, p.owner)
    return _places(p, key, s, e - s)


def _document_key(doc_id: str, text: str) -> list[Column]:
    return [F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("text_hash")]


def repeated_windows(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """``doc``, ``text_hash``, ``start`` and ``n``: runs of ``n`` windows, by
    their first word, whose words also start earlier: in a document with a
    smaller id, or earlier in the same one."""
    rows = docs.select(*_document_key(doc_id, text), F.col(text).cast("binary").alias("text")).filter("text IS NOT NULL")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(1, total // BUCKET_BYTES)
    common = common_runs(rows, window)

    def pack(batches):
        held, size = {}, 0
        for b in row_slices(batches, 200):
            for doc, text_hash, t in zip(*(b[c].to_pylist() for c in ("doc", "text_hash", "text")), strict=True):
                held[doc, text_hash] = b" ".join(t.split())
                size += len(t)
                if size >= SLICE_BYTES:
                    yield from _batches(pack_slice(held, window, buckets, common))
                    held, size = {}, 0
        yield from _batches(pack_slice(held, window, buckets, common))

    def _batches(packed):
        for row in packed:
            yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("bucket", pa.int64()), ("places", pa.binary()), ("strings", pa.binary()), ("known", pa.binary())])
    packed = rows.mapInArrow(pack, "bucket bigint, places binary, strings binary, known binary")

    def compare(batches):
        unzip = zstandard.ZstdDecompressor()
        bucket, places, strings = None, [], []

        def done():
            if places:
                yield from _place_batches(bucket_repeats(np.concatenate(places), [s for x in strings for s in x.split(b"\n")], window))

        for b in row_slices(batches, 50):
            for row in b.to_pylist():
                if row["bucket"] != bucket:
                    yield from done()
                    bucket, places, strings = row["bucket"], [], []
                yield from _place_batches(np.frombuffer(row["known"], PLACE))
                places.append(np.frombuffer(unzip.decompress(row["places"]), PLACE))
                strings.append(unzip.decompress(row["strings"]))
        yield from done()

    ordered = packed.repartition(F.col("bucket")).sortWithinPartitions("bucket")
    return ordered.mapInArrow(compare, "doc bigint, text_hash bigint, start int, n int")


def _place_batches(places: np.ndarray) -> Iterator[pa.RecordBatch]:
    if len(places):
        names = ["doc", "text_hash", "start", "n"]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(places[f])) for f in PLACE.names], names)


def removed_words(words: int, runs: list[dict], window: int) -> np.ndarray:
    """Which of a document's words lie in a repeated window."""
    edge = np.zeros(words + 1, np.int64)
    for r in runs:
        edge[r["start"]] += 1
        edge[r["start"] + r["n"] + window - 1] -= 1
    return np.cumsum(edge[:-1]) > 0


def remove_repeats(
    docs: DataFrame, carry: list[str], *, doc_id: str = "doc_id", text: str = "text", window: int = 20, digest: bool = False
) -> DataFrame:
    """One row for each document: ``doc``, a struct of its ``carry`` columns,
    ``n_words``, ``n_removed``, and ``kept``: the words that lie in no repeated
    window, joined by single spaces, or their SHA-256 with ``digest``.

    Words are runs of characters other than space, tab and line breaks, taken
    unchanged.  A NULL text has none.  A NULL id comes before all others.
    Documents that share an id are ordered by a hash of their text; rows that
    are equal in both do not count as repeats of one another.
    """
    marks = repeated_windows(docs, doc_id=doc_id, text=text, window=window)
    marks = marks.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    rows = docs.select(F.struct(*whole_columns(carry)).alias("row"), *_document_key(doc_id, text), F.col(text).cast("binary").alias("text"))
    joined = rows.join(marks, ["doc", "text_hash"], "left").select("row", "text", "runs")

    def run(batches):
        for b in row_slices(batches, 500):
            out = {"n_words": [], "n_removed": [], "kept": []}
            for t, runs in zip(b["text"].to_pylist(), b["runs"].to_pylist(), strict=True):
                words = (t or b"").split()
                gone = removed_words(len(words), runs or [], window)
                kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if runs else words)
                out["n_words"].append(len(words))
                out["n_removed"].append(int(gone.sum()))
                out["kept"].append(hashlib.sha256(kept).hexdigest() if digest else kept.decode())
            yield pa.RecordBatch.from_arrays(
                [b["row"], pa.array(out["n_words"], pa.int64()), pa.array(out["n_removed"], pa.int64()), pa.array(out["kept"], pa.string())],
                ["doc", "n_words", "n_removed", "kept"],
            )

    zero = F.lit(0).cast("long")
    schema = rows.select(F.col("row").alias("doc"), zero.alias("n_words"), zero.alias("n_removed"), F.lit("").alias("kept")).schema
    return joined.mapInArrow(run, schema)


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words,
    and a digest of what is left without them."""
    docs = table(spark, tables_dir, "documents")
    return remove_repeats(docs, ["doc_id"], digest=True).select("doc.doc_id", "n_words", "n_removed", F.col("kept").alias("kept_sha256"))

"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text; where tokens of both end at the same
byte, the text falls into groups that can be compared.  The groups are found by
divide and conquer: a common end near the middle of an interval is located by
bisection, both halves are treated alike, and an interval without one is a
group.  Tokens are linked where their byte ranges overlap, and each pair of ids
is counted by the documents that link it.

Neither tokenizer joins characters across a single space between two visible
ones, so texts are taken apart there and every segment is aligned only once per
worker.  Pair counts are looked up in a table of the most frequent pairs, whose
size has a limit; rarer pairs are joined.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import reliable_checkpoint, scratch_tables
from ..sources.tables import table
from .words import text_slices

SEGMENT_BREAK = re.compile(r"(?<=\S) (?=\S)")
MEMO_SEGMENTS = 400_000
FREQUENT_PAIRS = 1_000_000  # at most 12 MB in every worker


def common_ends(a: Sequence[int], b: Sequence[int]) -> list[int]:
    """The numbers that two rising lists share, which end with the same one, as
    places in the first list."""
    found, stack = [], [(0, len(a) - 1, 0, len(b) - 1)] if a else []
    while stack:
        # The interval ends at a shared number, a[a1] == b[b1].
        a0, a1, b0, b1 = stack.pop()
        middle = (a0 + a1) // 2
        if b0 < b1:
            for step in range(max(middle - a0, a1 - 1 - middle) + 1):
                for at in (middle - step, middle + step) if step else (middle,):
                    if a0 <= at < a1:
                        other = bisect_left(b, a[at], b0, b1)
                        if b[other] == a[at]:
                            break
                else:
                    continue
                stack += [(a0, at, b0, other), (at + 1, a1, other + 1, b1)]
                break
            else:
                found.append(a1)
        else:
            found.append(a1)
    return sorted(found)


class TokenPair:
    """Two tokenizers, and what they make of every segment seen so far."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_file(byte_level)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=pieces)
        self._bytes_a = _byte_level_tokens(self._a.get_vocab())
        names = (self._b.id_to_piece(k) for k in range(self._b.get_piece_size()))
        self._bytes_b = [
            bytes([int(p[3:5], 16)]) if self._b.is_byte(k) else p.replace("▁", " ").encode()
            for k, p in enumerate(names)
        ]
        self.n_b = len(self._bytes_b)
        self._length_a, self._length_b = (np.array(list(map(len, x))) for x in (self._bytes_a, self._bytes_b))
        self._forget()

    def _forget(self) -> None:
        self._memo: dict[str, int] = {}
        self.groups: list[str] = []
        self._sizes = array("q")  # tokens of either, groups, links; four numbers a segment
        self._links, self._link_ends = array("q"), array("q", [0])

    def segments(self, texts: list[str]) -> list[list[int]]:
        """Each text's segments, as places in the tables below."""
        if len(self._memo) > MEMO_SEGMENTS:
            self._forget()
        split, memo = [SEGMENT_BREAK.split(t) for t in texts], self._memo
        new = list({s for segments in split for s in segments if s not in memo})
        inner = [s for s in new if s and s == s.strip()]
        for k in range(0, len(inner), 1000):
            self._add(inner[k : k + 1000])
        for s in new:
            if s not in memo:
                self._add([s])
        return [[memo[s] for s in segments] for segments in split]

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sizes of all segments (-1 where a tokenizer changes its bytes), their
        links in a row, and where each segment's links end."""
        return np.array(self._sizes).reshape(-1, 4), np.array(self._links), np.array(self._link_ends)

    def _add(self, segments: list[str]) -> None:
        text = " ".join(segments)
        a = self._a.encode(" " + text, add_special_tokens=False).ids
        b = self._b.encode(text)
        raw = (" " + text).encode()
        if any(b"".join(map(names.__getitem__, ids)) != raw for names, ids in ((self._bytes_a, a), (self._bytes_b, b))):
            if len(segments) > 1:
                half = len(segments) // 2
                self._add(segments[:half])
                self._add(segments[half:])
            else:
                self._store(segments[0], "", (-1, -1, -1, -1), [])
            return
        ends_a, ends_b = np.cumsum(self._length_a[a]), np.cumsum(self._length_b[b])
        cuts_a = common_ends(ends_a.tolist(), ends_b.tolist())
        cuts_b = np.searchsorted(ends_b, ends_a[cuts_a]).tolist()
        # Every stretch between two ends lies in one token of each.
        stretches = np.union1d(ends_a, ends_b)
        links = np.array(a)[np.searchsorted(ends_a, stretches)] * self.n_b + np.array(b)[np.searchsorted(ends_b, stretches)]
        names_a, names_b, groups, a0, b0 = list(map(str, a)), list(map(str, b)), [], 0, 0
        for a1, b1 in zip(cuts_a, cuts_b):
            groups.append(",".join(names_a[a0 : a1 + 1]) + "|" + ",".join(names_b[b0 : b1 + 1]))
            a0, b0 = a1 + 1, b1 + 1
        ends = np.cumsum([len(s.encode()) + 1 for s in segments])
        last = np.stack([np.searchsorted(x, ends) + 1 for x in (ends_a, ends_b, ends_a[cuts_a], stretches)], axis=1)
        before = [0, 0, 0, 0]
        for segment, now in zip(segments, last.tolist()):
            sizes = [n - m for n, m in zip(now, before)]
            self._store(segment, ";".join(groups[before[2] : now[2]]), sizes, links[before[3] : now[3]].tolist())
            before = now

    def _store(self, segment: str, groups: str, sizes: Sequence[int], links: list[int]) -> None:
        self._memo[segment] = len(self.groups)
        self.groups.append(groups)
        self._sizes.extend(sizes)
        self._links.extend(links)
        self._link_ends.append(len(self._links))


def _byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """Each token's bytes.  Byte-level vocabularies write a printable byte as
    the character of its number, and the others as characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    names = {k: token for token, k in vocabulary.items()}
    return [
        bytes(byte[c] for c in names[k]) if all(c in byte for c in names.get(k, " ")) else b""
        for k in range(max(names) + 1)
    ]


_PAIRS: dict[tuple[str, str], TokenPair] = {}


def token_pair(byte_level: str, pieces: str) -> TokenPair:
    """The worker's own :class:`TokenPair` for two files."""
    if (byte_level, pieces) not in _PAIRS:
        _PAIRS[byte_level, pieces] = TokenPair(byte_level, pieces)
    return _PAIRS[byte_level, pieces]


_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _align(byte_level: str, pieces: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            both, rows = token_pair(byte_level, pieces), []
            found = both.segments([t or "" for t in batch["text"].to_pylist()])
            sizes, links, ends = both.tables()
            for segments in found:
                total = sizes[segments]
                if (total < 0).any() or not total[:, 0].any():
                    rows.append((0, 0, 0, 0, "", b"", b""))
                    continue
                starts = ends[segments]
                taken = total[:, 3]
                at = np.repeat(starts - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())
                pairs, times = np.unique(links[at], return_counts=True)
                digest = hashlib.sha256(";".join([both.groups[s] for s in segments]).encode()).hexdigest()
                rows.append((*total.sum(axis=0).tolist(), digest, pairs.astype("<u4").tobytes(), times.astype("<u4").tobytes()))
            names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
            types = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([batch["doc"], *columns], ["doc", *names])

    return align


def _pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, docs = np.unique(np.frombuffer(b"".join(batch["pairs"].to_pylist()), "<u4"), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(docs.astype(np.int64))], ["pair", "docs"])


def aligned_tokens(
    docs: DataFrame,
    byte_level: str,
    pieces: str,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    frequent_pairs: int = FREQUENT_PAIRS,
) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer align in every
    document.

    The files ``byte_level`` and ``pieces`` lie where every executor reads them.
    A row per document: tokens ``n_a`` and ``n_b``, common groups, links, links
    that are the most frequent ones of their first token in all documents
    (``n_best``), the summed document counts of all links (``count_sum``), and a
    digest of the groups.  A NULL or empty text, or one whose bytes a tokenizer
    changes, has no tokens: zeros and an empty digest.  Rows that repeat count
    as documents of their own; other columns are ignored; an empty table gives
    no rows."""
    spark = docs.sparkSession
    id_type = docs.select(F.col(doc_id).alias("doc")).schema["doc"].dataType.simpleString()
    with scratch_tables(spark, "token-alignment") as scratch:
        rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).cast("string").alias("text"))
        aligned = rows.mapInArrow(_align(byte_level, pieces), f"doc {id_type}, {_ALIGNED}, pairs binary, times binary")
        aligned = scratch.store(aligned.withColumn("row", F.monotonically_increasing_id()), "documents")

        n_b = token_pair(byte_level, pieces).n_b
        counts = aligned.select("pairs").mapInArrow(_pairs_of, "pair long, docs long").groupBy("pair").agg(
            F.sum("docs").alias("docs")
        )
        counts = scratch.store(counts.withColumn("a", F.floor(F.col("pair") / n_b)), "counts")
        best = counts.groupBy("a").agg(F.max("docs").alias("most"))
        counts = scratch.store(
            counts.join(best, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")), "pairs"
        )
        frequent = counts.orderBy(F.desc("docs"), "pair").limit(frequent_pairs).toArrow().sort_by("pair")
        known = spark.sparkContext.broadcast((
            frequent["pair"].to_numpy().astype("<u4"), frequent["docs"].to_numpy(), frequent["best"].to_numpy(),
        ))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pair, docs_of, is_best = known.value
            for batch in batches:
                sums = []
                for pairs, times in zip(batch["pairs"].to_pylist(), batch["times"].to_pylist()):
                    pairs, times = np.frombuffer(pairs, "<u4"), np.frombuffer(times, "<u4").astype(np.int64)
                    at = np.minimum(np.searchsorted(pair, pairs), len(pair) - 1)
                    hit = pair[at] == pairs if len(pairs) else np.zeros(0, bool)
                    n = np.where(hit, times, 0)
                    rare = [{"pair": p, "times": t} for p, t in zip(pairs[~hit].tolist(), times[~hit].tolist())]
                    sums.append((int(n @ is_best[at]), int(n @ docs_of[at]), rare) if len(pairs) else (0, 0, []))
                n_best, count_sum, rare = zip(*sums)
                rare_type = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64()), pa.array(rare, rare_type)],
                    ["row", "n_best", "count_sum", "rare"],
                )

        looked_up = scratch.store(
            aligned.select("row", "pairs", "times").mapInArrow(
                look_up, "row long, n_best long, count_sum long, rare array<struct<pair:long,times:long>>"
            ),
            "frequent",
        )
        rare = looked_up.select("row", F.inline("rare")).join(counts, "pair").select(
            "row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
            (F.col("times") * F.col("docs")).alias("count_sum"),
        )
        sums = looked_up.select("row", "n_best", "count_sum").union(rare).groupBy("row").agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
        )
        return reliable_checkpoint(
            aligned.drop("pairs", "times").join(sums, "row").select(
                F.col("doc").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
            )
        )


def aligned_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of a byte-level and a piece tokenizer over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned_tokens(
        table(spark, tables_dir, "documents"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )

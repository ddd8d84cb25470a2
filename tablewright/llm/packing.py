"""Packing documents into training sequences of a fixed length.

Texts become token ids, each document closed by an end id, and are cut where
they fill a whole sequence.  The pieces are dealt to buckets of some million
tokens, and each bucket is packed on its own by multiway differencing in the
manner of Karmarkar and Karp.  Pieces sorted by length form partial partitions
of one piece per window; the two with the largest imbalance are merged, the
fullest windows of one with the emptiest of the other, until one partition with
near-equal windows is left.

A bucket starts with as few windows as its tokens can fill.  As documents may be
cut, a window over capacity passes its overhang to windows with room, and the
number of windows rises only when there is none left.  So a bucket pads less
than one sequence in all.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table
from .words import text_slices

SEQUENCE_TOKENS = 2048
END_ID = 1
BUCKET_BYTES = 8 << 20  # of text; its tokens are fewer
MEMO_WORDS = 500_000


class WordTokenizer:
    """Token ids of many texts, for a tokenizer that drops white space and so
    treats each word alone: every word is tokenised once and then looked up."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True
        self._memo: dict[str, bytes] = {}  # ids as 32-bit numbers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        # A full stop or comma after a plain letter is a token of its own.
        texts = pc.replace_substring_regex(texts, "([a-z])([.,])( |$)", r"\1 \2\3")
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        ids = self._word_ids(coded.dictionary)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        starts, which = np.cumsum(lengths) - lengths, coded.indices.to_numpy()
        taken = lengths[which]
        ends = np.concatenate(([0], np.cumsum(taken)))
        found = flat[np.repeat(starts[which] - ends[:-1], taken) + np.arange(ends[-1])]
        return found, ends[words.offsets.to_numpy()[1:] - words.offsets[0].as_py()]

    def _word_ids(self, words: pa.Array) -> list[bytes]:
        if len(self._memo) > MEMO_WORDS:
            self._memo.clear()
        memo, names, plain = self._memo, words.to_pylist(), pc.utf8_is_alpha(words).to_pylist()
        new = [w for w, letters in zip(names, plain) if letters and w not in memo]
        for k in range(0, len(new), 1000):
            self._encode_letters(new[k : k + 1000])
        new = [w for w in names if w not in memo]
        for k in range(0, len(new), 1000):
            found = self._tokenizer.encode_batch_fast(new[k : k + 1000], add_special_tokens=False)
            memo.update((w, np.array(e.ids, np.uint32).tobytes()) for w, e in zip(new[k : k + 1000], found))
        return [memo[w] for w in names]

    def _encode_letters(self, words: list[str]) -> None:
        """Words of letters alone, in one call: each ends where a token ends a
        word.  If one of them makes several words, they are left for later."""
        ids = np.array(self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = 4 * np.flatnonzero(self._ends_word[ids]) + 4
        if len(ends) == len(words):
            data, start = ids.tobytes(), 0
            for word, end in zip(words, ends.tolist()):
                self._memo[word] = data[start:end]
                start = end


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def window_sums(lengths: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Multiway differencing: a matrix whose columns list the pieces of each
    window (-1 for none), and the windows' sums."""
    order = np.argsort(-lengths, kind="stable")
    order = np.concatenate((order, np.full(-len(order) % windows, -1)))
    known = np.append(lengths, 0)  # piece -1 has length 0
    parts = [(row[None, :], known[row]) for row in order.reshape(-1, windows)]
    heap = [(-int(np.ptp(sums)), k) for k, (_, sums) in enumerate(parts)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        (pieces_a, sums_a), (pieces_b, sums_b) = parts[a], parts[b]
        full, empty = np.argsort(-sums_a, kind="stable"), np.argsort(sums_b, kind="stable")
        merged = np.vstack((pieces_a[:, full], pieces_b[:, empty])), sums_a[full] + sums_b[empty]
        parts[a] = parts[b] = None  # type: ignore[call-overload]
        parts.append(merged)
        heapq.heappush(heap, (-int(np.ptp(merged[1])), len(parts) - 1))
    return parts[heap[0][1]]


def pack_pieces(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Packs pieces of at most ``capacity`` tokens: rows of piece, first token
    in it, number of tokens, window and place in the window."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    columns, _ = window_sums(lengths, windows)
    out, over, room = [], [], []
    for window, pieces in enumerate(columns.T.tolist()):
        at = 0
        for piece in pieces:
            length = int(lengths[piece]) if piece >= 0 else 0
            taken = min(length, capacity - at)
            if taken:
                out.append((piece, 0, taken, window, at))
            if length > taken:
                over.append((piece, taken, length - taken))
            at += taken
        room.append((window, at))
    room = [r for r in reversed(room) if r[1] < capacity]
    for piece, start, length in over:
        while length:
            if not room:
                room, windows = [(windows, 0)], windows + 1
            window, at = room.pop()
            taken = min(length, capacity - at)
            out.append((piece, start, taken, window, at))
            start, length, at = start + taken, length - taken, at + taken
            if at < capacity:
                room.append((window, at))
    return out


def packed_sequences(
    docs: DataFrame,
    tokenizer: str,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """All documents as pieces of sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a word tokenizer's file, which every executor
    reads.  A row per piece: ``doc_id``, ``start`` and ``length`` in the
    document's tokens, its ``ids`` (32-bit little-endian numbers),
    ``doc_tokens``, ``sequence_id`` and the piece's ``offset`` there.  A NULL or
    empty text is the end id alone.  Rows that repeat are documents of their
    own; other columns are ignored; an empty table gives no rows."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0)), F.count(F.lit(1))).first()
    buckets = -(-(size[0] or size[1] or 1) // BUCKET_BYTES)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer).encode
        for batch in text_slices(batches, "text", 2 << 20):
            ids, ends = encode(batch["text"])
            # Each document's end id goes in after its own ids.
            ids = np.insert(ids, ends, end_id).astype("<u4")
            ends = ends + np.arange(1, len(ends) + 1)
            totals = np.diff(ends, prepend=0)
            counts = -(-totals // capacity)
            row = np.repeat(np.arange(len(totals)), counts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * capacity
            length = np.minimum(capacity, totals[row] - start)
            offsets = np.append(np.cumsum(length) - length, len(ids)).astype(np.int32) * 4
            data = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(start), pa.array(length), data, pa.array(totals[row])],
                ["doc_id", "start", "length", "ids", "doc_tokens"],
            )

    def pack(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        packed = pack_pieces(bucket["length"].to_numpy(), capacity)
        piece, first, length, window, at = np.array(packed, np.int64).T
        ids = bucket["ids"].combine_chunks() if bucket["ids"].num_chunks != 1 else bucket["ids"].chunk(0)
        cut = [ids[p].as_buffer()[4 * f : 4 * (f + n)].to_pybytes() for p, f, n in zip(piece.tolist(), first.tolist(), length.tolist())]
        whole = bucket.take(pa.array(piece))
        return pa.table({
            "doc_id": whole["doc_id"],
            "start": pc.add(whole["start"], pa.array(first)),
            "length": pa.array(length),
            "ids": pa.array(cut, pa.binary()),
            "doc_tokens": whole["doc_tokens"],
            "sequence_id": pa.array(key[0].as_py() * 2**32 + window),
            "offset": pa.array(at),
        })

    columns = f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long"
    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(buckets)).alias("bucket")
    return (
        rows.mapInArrow(pieces, columns)
        .select("*", dealt)
        .groupBy("bucket")
        .applyInArrow(pack, f"{columns}, sequence_id long, offset long")
    )


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens: where each piece lies, with a
    checksum of its token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_sequences(table(spark, tables_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

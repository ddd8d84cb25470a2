"""Benchmark decontamination: find passages of evaluation items in a corpus.

One Aho-Corasick automaton holds every 13-word window of the items, in
normalised form (lower case, words joined by single spaces).  Each document
is normalised and scanned once, whatever the number of items, and the hits
are mapped back to character offsets of the original text.

Each task builds the automaton from broadcast windows.  Their
size is checked: items beyond ``block_bytes`` of window text go to further
automata, and the documents, kept in the shared folder between passes, are
scanned once for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import whole_columns
from ..session import reliable_checkpoint
from ..sources.tables import table
from .words import folded_words, row_slices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = (
    "struct<n_words:bigint,n_hit:bigint,items:array<string>,"
    "spans:array<struct<start:int,end:int>>,word_runs:array<struct<first:int,last:int>>>"
)


def item_windows(text: str | None, window: int) -> list[str]:
    """The windows of an item: ``window`` words each, or all words of a
    shorter item.  Bytes are held as Latin-1, one character for each."""
    words = folded_words((text or "").encode())
    last = max(len(words) - window, 0)
    return [" ".join(w.decode("latin-1") for w in words[i : i + window]) for i in range(last + 1)] if words else []


def _blocks(items: Iterable, window: int, block_bytes: int) -> Iterator[dict[str, list]]:
    """Windows with the ids of their items, in blocks of bounded size."""
    block, size = {}, 0
    for item_id, text in items:
        for w in item_windows(text, window):
            if w not in block:
                size += len(w)
            block.setdefault(w, []).append(item_id)
        if size >= block_bytes:
            yield block
            block, size = {}, 0
    if block:
        yield block


def build_automaton(block: dict[str, list]) -> tuple:
    """The automaton over a block's windows, their lengths and their items."""
    found, lengths, ids = ahocorasick.Automaton(ahocorasick.STORE_INTS), [], []
    for k, (w, items) in enumerate(block.items()):
        found.add_word(f" {w} ", k)
        lengths.append(w.count(" ") + 1)
        ids.append({i for i in items if i is not None})
    found.make_automaton()
    return found, np.array(lengths, np.int64), ids


def _merge(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def scan_text(text: str | None, automaton: tuple, before: dict | None = None) -> dict:
    """Hits of one text: its word count, hit words, items, and the hit
    passages as character spans of the text.  ``before`` holds the hits of an
    earlier automaton, which are added to."""
    found, lengths, ids = automaton
    words = folded_words((text or "").encode())
    items = set(before["items"]) if before else set()
    runs = [(r["first"], r["last"]) for r in before["word_runs"]] if before else []
    if words and len(lengths):
        normal = b" " + b" ".join(words) + b" "
        if hits := list(found.iter(normal.decode("latin-1"))):
            ends, which = np.array(hits, np.int64).T
            spaces = np.flatnonzero(np.frombuffer(normal, np.uint8) == 32)
            last = np.searchsorted(spaces, ends) - 1
            runs += zip((last - lengths[which] + 1).tolist(), last.tolist(), strict=True)
            items.update(*(ids[k] for k in set(which.tolist())))
    runs = _merge(runs)
    spans = []
    if runs:
        at = [m.span() for m in WORD.finditer(text)]
        spans = [{"start": at[a][0], "end": at[b][1]} for a, b in runs]
    return {
        "n_words": len(words),
        "n_hit": sum(b - a + 1 for a, b in runs),
        "items": sorted(items),
        "spans": spans,
        "word_runs": [{"first": a, "last": b} for a, b in runs],
    }


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    carry: list[str],
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """One row for each document: ``doc``, a struct of its ``carry`` columns,
    and ``found``, a struct of

    * ``n_words``, ``n_hit``: its words, and those inside an item's window;
    * ``items``: ids of the items with a window in it, as sorted strings;
    * ``spans``: the hit passages as [start, end) characters of the text;
    * ``word_runs``: the same passages as first and last word.

    A NULL or wordless text has no hits; an item without words is never found;
    an item with a NULL id is found but not named.  Repeated documents each
    get their row; repeated items count as one by their id.  Other columns may
    have any names.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*whole_columns(carry)).alias("doc"), F.col(text).alias("text"), F.lit(None).cast(FOUND).alias("found"))
    listed = items.select(F.col(item_id).cast("string"), F.col(item_text)).toLocalIterator()
    blocks = _blocks(listed, window, block_bytes)
    block = next(blocks, {})
    while following := next(blocks, None):
        rows = reliable_checkpoint(_scan(rows, spark.sparkContext.broadcast(block), ["doc", "text", "found"]))
        block = following
    return _scan(rows, spark.sparkContext.broadcast(block), ["doc", "found"])


def _scan(rows: DataFrame, shared, keep: list[str]) -> DataFrame:
    kind = pa.struct([
        ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("word_runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
    ])

    def run(batches):
        automaton = build_automaton(shared.value)
        for b in row_slices(batches):
            hits = [scan_text(t, automaton, f) for t, f in zip(b["text"].to_pylist(), b["found"].to_pylist(), strict=True)]
            out = {"doc": b["doc"], "text": b["text"], "found": pa.array(hits, kind)}
            yield pa.RecordBatch.from_arrays([out[c] for c in keep], keep)

    return rows.mapInArrow(run, rows.select(*keep).schema)


def is_contaminated(found: str = "found") -> F.Column:
    """At least one hit word, and at least one in twenty."""
    hit, words = F.col(f"{found}.n_hit"), F.col(f"{found}.n_words")
    return (hit > 0) & (20 * hit >= words)


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without those that are contaminated, columns unchanged."""
    return find_contamination(docs, items, docs.columns).filter(~is_contaminated()).select("doc.*")


def benchmark_contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: how much of it comes from the benchmark, from which
    items, and whether it should leave the training data."""
    found = find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), ["doc_id"])
    return found.select(
        "doc.doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "found.spans",
    )

"""Byte-level word helpers shared by the text operators.

Texts are handled as UTF-8 bytes: ``bytes.translate`` folds case and
separators in one pass, and every byte of a non-ASCII character stays a word
byte, so splitting on spaces gives the words exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: A-Z folds to a-z; digits, letters and bytes of non-ASCII characters stay;
#: everything else separates words.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)


def folded_words(text: bytes) -> list[bytes]:
    """The lower-cased words of a text: runs of digits, letters and non-ASCII."""
    return text.translate(FOLD).split()


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000, limit: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut to at most ``rows`` rows and ``limit`` bytes, or one
    row, so that only a few texts are held as Python objects at a time."""
    for batch in batches:
        waiting = [batch.slice(start, rows) for start in range(0, batch.num_rows, rows)][::-1]
        while waiting:
            part = waiting.pop()
            if part.num_rows > 1 and part.nbytes > limit:
                half = part.num_rows // 2
                waiting += [part.slice(half), part.slice(0, half)]
            else:
                yield part


def _random_table(seed: int, size: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE_VALUES = _random_table(1, 256)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_INVERSE_STEP = np.uint64(pow(int(_STEP), -1, 2**64))
_CACHE: dict[str, np.ndarray] = {}


#: Most powers that a worker keeps; longer texts make their own.
KEPT_POWERS = 4 << 20


def _step_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > KEPT_POWERS:
        return _powers(_STEP, n), _powers(_INVERSE_STEP, n)
    if len(_CACHE.get("up", ())) < n:
        size = max(n, 1 << 16)
        _CACHE["up"], _CACHE["down"] = _powers(_STEP, size), _powers(_INVERSE_STEP, size)
    return _CACHE["up"], _CACHE["down"]


def word_hashes(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words of ``joined``, whose words are
    separated by single spaces, with none at the ends.

    A word's hash is a polynomial over its bytes, read off a running sum and
    shifted back to its start, so equal words hash equally anywhere.
    """
    if not joined:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    data = np.frombuffer(joined, np.uint8)
    up, down = _step_powers(len(data) + 1)
    total = np.empty(len(data) + 1, np.uint64)
    total[0] = 0
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    spaces = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], spaces + 1))
    ends = np.concatenate((spaces, [len(data)]))
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts


def window_hashes(words: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, by their order."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    factors = _random_table(seed, 2)
    # Doubling: hashes of runs of 1, 2, 4, ... words make up the wanted length.
    out, done = np.zeros(n, np.uint64), 0
    run, size = mix(words ^ factors[0]), 1
    while True:
        if length & size:
            out = mix(out * np.uint64(0x9FB21C651E98DF25) + run[done : done + n] + np.uint64(size))
            done += size
        if done == length:
            return out
        run = mix(run[:-size] * factors[1] + run[size:])
        size *= 2


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut to slices of at most ``limit`` bytes of text, or one
    row, so that memory doesn't depend on how long the texts are."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end

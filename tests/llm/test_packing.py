"""Packing against the tokenizer itself, on small texts made up for the test."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablewright.llm.packing import WordTokenizer, pack_pieces, packed_sequences

from ..helpers import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    None, "", " ", "\n\n", "One. Two, three.\nFour", "don't  stop.,. it's", "<|endoftext|> x<|startoftext|>", "İstanbul ΣΑΣ.",
    "été x y z\x1cw", "中文文本，没有空格。" * 40, "word " * 6000, "a" * 3000, "1.5, 2.", "tab\tand\rreturn.", "ﬁ ½ Ⅷ.",
]


def test_words_looked_up_give_the_same_ids(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    texts = ODD + pq.read_table(data_dir("sf0.01") + "/documents.parquet")["text"].to_pylist()
    ids, ends = WordTokenizer(PATH).encode(pa.array(texts))
    plain = Tokenizer.from_file(PATH)
    for text, found in zip(texts, np.split(ids, ends[:-1])):
        assert found.tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("capacity", [10, 64, 2048])
def test_bucket_pads_less_than_one_sequence(capacity):
    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 500)
    packed = pack_pieces(lengths, capacity)
    windows, covered = defaultdict(list), defaultdict(list)
    for piece, first, n, window, at in packed:
        windows[window].append((at, n))
        covered[piece].append((first, n))
    for spans, wanted in [(covered, dict(enumerate(lengths))), (windows, None)]:
        for key, parts in spans.items():
            end = 0
            for start, n in sorted(parts):
                assert start == end and n > 0
                end += n
            assert end == wanted[key] if wanted else end <= capacity
    assert len(covered) == 500 and len(windows) == -(-lengths.sum() // capacity)


def test_sequences_hold_every_token_once(spark):
    rows = [(k, text, "x") for k, text in enumerate(ODD * 3)] + [(0, "again", "x"), (None, "no id", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = packed_sequences(docs, PATH, capacity=128).collect()
    plain, texts, sequences = Tokenizer.from_file(PATH), defaultdict(list), defaultdict(list)
    for r in out:
        assert len(r["ids"]) == 4 * r["length"]
        texts[r["doc_id"]].append((r["start"], r["ids"], r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for k, text, _ in rows[1:-3]:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(x for _, x, _ in sorted(texts[k])), "<u4").tolist() == ids
        assert {n for *_, n in texts[k]} == {len(ids)}
    assert sum(len(x) for _, x, _ in texts[None]) == 2 * 4 * 3
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == list(np.cumsum([0] + [n for _, n in parts[:-1]]))
        assert parts[-1][0] + parts[-1][1] <= 128
    assert sum(n for p in sequences.values() for _, n in p) > 128 * (len(sequences) - 1)


def test_no_documents(spark):
    assert packed_sequences(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
